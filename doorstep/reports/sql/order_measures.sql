-- The headline order measures of the clean window per purchase month, and overall (a null month).
-- uses: order_outcomes
SELECT strftime(purchased_at, '%Y-%m') AS order_month,
       count(*) AS total_orders,
       round(avg(100 * is_successful::INT) FILTER (is_eligible), 2) AS completion_rate_pct,
       round(avg(100 * is_breach::INT) FILTER (is_delivered), 2) AS breach_rate_pct,
       round(avg(transit_days) FILTER (is_delivered), 2) AS avg_transit_days,
       round(avg(delay_days) FILTER (is_delivered), 2) AS avg_delay_days,
       round(avg(fulfillment_days) FILTER (is_delivered), 2) AS avg_fulfillment_days,
       round(avg(if(order_status IN ('canceled', 'unavailable'), 100, 0)), 2)
           AS cancellation_rate_pct
FROM order_outcomes
WHERE is_bought_in_window
GROUP BY ROLLUP (order_month)
