-- Orders, attempts and drivers of every known zone that has any.
-- uses: dim_zone order_zones stage_attempts
WITH activity AS (
    SELECT zone_id, order_id FROM order_zones
    UNION ALL BY NAME
    SELECT zone_id, attempt_status, driver_id FROM stage_attempts
)
SELECT zone_id, zone_label, count(order_id) AS order_count, count(attempt_status) AS total_attempts,
       count(*) FILTER (attempt_status = 'failed') AS failed_attempts,
       count(DISTINCT driver_id) AS driver_count,
       failed_attempts / nullif(total_attempts, 0) AS failure_rate,
       total_attempts / nullif(driver_count, 0) AS attempts_per_driver
FROM activity JOIN dim_zone USING (zone_id)
GROUP BY zone_id, zone_label
