-- Every order twice, with its outcomes: as it stands 'now', and as it stood at the 'cutoff'.
-- uses: stage_orders
WITH hidden AS (
    SELECT *,
           (order_status = 'delivered' AND handed_over_at > '2018-06-01') IS TRUE AS handover,
           (order_status = 'delivered' AND delivered_at > '2018-06-01') IS TRUE AS delivery
    FROM stage_orders
), states AS (
    SELECT *, false AS is_masked, 'now' AS seen FROM stage_orders
    UNION ALL
    SELECT * EXCLUDE (handover, delivery)
             REPLACE (if(handover, 'processing', if(delivery, 'shipped', order_status))
                          AS order_status,
                      if(handover, NULL, handed_over_at) AS handed_over_at,
                      if(delivery, NULL, delivered_at) AS delivered_at),
           handover OR delivery, 'cutoff'
    FROM hidden
)
SELECT *,
       date_diff('microsecond', purchased_at, approved_at) / 3600e6 AS approval_lag_hours,
       date_diff('microsecond', approved_at, handed_over_at) / 86400e6 AS carrier_lag_days,
       date_diff('microsecond', handed_over_at, delivered_at) / 86400e6 AS transit_days,
       date_diff('microsecond', purchased_at, delivered_at) / 86400e6 AS fulfillment_days,
       date_diff('microsecond', estimated_at, delivered_at) / 86400e6 AS delay_days,
       CASE WHEN transit_days IS NULL THEN 'missing_timestamp'
            WHEN transit_days < 0 THEN 'negative_duration'
            WHEN transit_days = 0 THEN 'zero_duration'
            ELSE 'valid' END AS transit_quality,
       delay_days > 0 AS is_breach,
       handed_over_at IS NOT NULL AS is_eligible,
       is_eligible AND delivered_at IS NOT NULL AND order_status = 'delivered' AS is_successful,
       is_eligible AND order_status NOT IN ('delivered', 'canceled', 'unavailable') AS is_unresolved
FROM states
