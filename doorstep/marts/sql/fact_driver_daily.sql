-- Each driver version's attempts on every calendar day that it covers.
-- uses: dim_driver calendar_days stage_attempts
SELECT d.driver_id, date_key, version_number, driver_key,
       count(attempt_id) AS total_attempts,
       count(*) FILTER (attempt_status = 'success') AS successful_attempts,
       count(*) FILTER (attempt_status = 'failed') AS failed_attempts,
       count(DISTINCT zone_id) AS zones_covered,
       successful_attempts / nullif(total_attempts, 0) AS success_rate,
       total_attempts > 0 AS is_active_day
FROM dim_driver d
JOIN calendar_days ON full_date BETWEEN row_effective_date AND row_end_date
LEFT JOIN stage_attempts a ON a.driver_id = d.driver_id AND attempt_timestamp::DATE = full_date
GROUP BY d.driver_id, date_key, version_number, driver_key
