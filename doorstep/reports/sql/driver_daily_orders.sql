-- The orders that each driver handled, delivered and failed per day.
-- uses: order_outcomes
WITH handled AS (
    SELECT DISTINCT driver_id, attempt_timestamp::DATE AS attempt_date, order_id, attempt_status
    FROM delivery_attempts
    WHERE driver_id IS NOT NULL
)
SELECT driver_id, attempt_date, count(DISTINCT order_id) AS orders_handled,
       count(*) FILTER (attempt_status = 'success') AS orders_delivered,
       count(*) FILTER (attempt_status = 'failed') AS orders_failed,
       count(*) FILTER (attempt_status = 'success' AND is_breach) AS orders_late,
       avg(transit_days) FILTER (attempt_status = 'success') AS avg_transit_days
FROM handled LEFT JOIN order_outcomes USING (order_id)
GROUP BY ALL
