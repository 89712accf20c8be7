-- The orders that match an assertion's rule. A sound build has none for the rules left out here.
-- uses: order_outcomes
WITH judged AS (
    SELECT *, unnest([
        if(is_successful
           AND NOT list_has_all([2016, 2017, 2018], [year(purchased_at), year(handed_over_at),
                                                     year(delivered_at), year(estimated_at)]),
           'terminal_keys', NULL),
        if(is_unresolved, 'unresolved', NULL),
        if(order_status = 'delivered' AND NOT is_successful, 'delivered_anomaly', NULL),
        if(transit_days < 0, 'negative_duration', NULL),
        if(least(approval_lag_hours, carrier_lag_days, transit_days) < 0, 'milestone_order', NULL)
    ]) AS rule
    FROM order_outcomes
)
SELECT order_id, rule, order_status, purchased_at, approved_at, handed_over_at, delivered_at
FROM judged
WHERE rule IS NOT NULL
