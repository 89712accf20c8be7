-- The fleet's pooled success rate and the share of versions that ever worked.
-- uses: fact_driver_daily
SELECT sum(successful_attempts) / nullif(sum(total_attempts), 0) AS driver_success_rate,
       count(DISTINCT driver_key) AS driver_versions,
       count(DISTINCT driver_key) FILTER (is_active_day) AS active_versions,
       active_versions / nullif(driver_versions, 0) AS active_driver_rate
FROM fact_driver_daily
