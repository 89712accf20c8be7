-- The ten combinations of zone and severity where first attempts succeed least.
-- uses: fact_delivery_attempts dim_zone dim_weather
SELECT zone_label, severity, count(DISTINCT order_id) AS total_orders,
       count_if(is_first_attempt AND attempt_status = 'success') / total_orders
           AS first_attempt_success_rate
FROM fact_delivery_attempts JOIN dim_zone USING (zone_key) JOIN dim_weather USING (weather_key)
GROUP BY zone_label, severity
HAVING total_orders > 50
ORDER BY first_attempt_success_rate, zone_label, severity
LIMIT 10
