-- The failure rate of attempts by weather severity and state.
-- uses: fact_delivery_attempts dim_zone dim_weather
SELECT severity, dominant_state, count(*) AS total_attempts,
       avg((attempt_status = 'failed')::INT) AS failure_rate
FROM fact_delivery_attempts JOIN dim_zone USING (zone_key) JOIN dim_weather USING (weather_key)
GROUP BY ALL
