-- Orders and attempts by the severity of their weather.
-- uses: fact_order_lifecycle fact_delivery_attempts dim_weather
WITH deliveries AS (
    SELECT severity, count(*) AS orders, avg(transit_days) AS avg_transit_days,
           avg(is_breach::INT) AS breach_rate
    FROM fact_order_lifecycle JOIN dim_weather ON weather_key = delivery_weather_key
    GROUP BY severity
), visits AS (
    SELECT severity, count(*) AS attempts, avg((attempt_status = 'failed')::INT) AS failure_rate
    FROM fact_delivery_attempts JOIN dim_weather USING (weather_key)
    GROUP BY severity
)
SELECT severity, coalesce(orders, 0) AS delivered_orders, avg_transit_days, breach_rate,
       coalesce(attempts, 0) AS total_attempts, failure_rate
FROM deliveries FULL JOIN visits USING (severity)
