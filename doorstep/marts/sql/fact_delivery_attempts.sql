-- Each attempt with its keys, its driver's version and its place among the order's attempts.
-- uses: stage_attempts calendar_days dim_zone dim_weather dim_driver
SELECT attempt_id, order_id, a.driver_id, a.zone_id, attempt_number, attempt_timestamp,
       attempt_status, c.date_key AS attempt_date_key, z.zone_key, w.weather_key,
       if(failed_reason_id SIMILAR TO 'FR0[1-9]', md5(failed_reason_id), NULL) AS failed_reason_key,
       driver_key, version_number,
       attempt_number = 1 AS is_first_attempt,
       rank() OVER (PARTITION BY order_id ORDER BY attempt_number DESC) = 1 AS is_final_attempt,
       count(*) OVER (PARTITION BY order_id) AS order_attempts,
       home_zone_id = a.zone_id AS is_home_zone_driver
FROM stage_attempts a
LEFT JOIN calendar_days c ON c.full_date = attempt_timestamp::DATE
LEFT JOIN dim_zone z ON z.zone_id = a.zone_id
LEFT JOIN dim_weather w ON w.zone_id = a.zone_id AND w.weather_date = attempt_timestamp::DATE
LEFT JOIN dim_driver d ON d.driver_id = a.driver_id
      AND attempt_timestamp::DATE BETWEEN row_effective_date AND row_end_date
