-- One driver's attempts by day and zone, as far as they match every dimension.
-- uses: fact_delivery_attempts dim_zone dim_weather
SELECT attempt_timestamp::DATE AS attempt_date, zone_label, severity, count(*) AS total_attempts,
       count(*) FILTER (attempt_status = 'failed') AS failed_attempts,
       failed_attempts / total_attempts AS failure_rate
FROM fact_delivery_attempts JOIN dim_zone USING (zone_key) JOIN dim_weather USING (weather_key)
WHERE driver_id = 'DRV0126' AND attempt_date_key IS NOT NULL AND driver_key IS NOT NULL
GROUP BY attempt_date, zone_label, severity
