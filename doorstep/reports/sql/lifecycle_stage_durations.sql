-- Mean, median and 90th percentile of each order stage, and the late rate of its orders.
-- uses: order_outcomes
WITH durations AS (
    SELECT *
    FROM (SELECT is_breach, approval_lag_hours / 24 AS approval, carrier_lag_days AS carrier,
                 transit_days AS transit, fulfillment_days AS fulfillment
          FROM order_outcomes)
    UNPIVOT (duration FOR stage IN (approval, carrier, transit, fulfillment))
)
SELECT stage, count(duration) AS order_count, avg(duration) AS mean_days,
       quantile_cont(duration, 0.5) AS median_days, quantile_cont(duration, 0.9) AS p90_days,
       avg(is_breach::INT) AS late_rate
FROM (SELECT unnest(['approval', 'carrier', 'transit', 'fulfillment']) AS stage)
LEFT JOIN durations USING (stage)
GROUP BY stage
