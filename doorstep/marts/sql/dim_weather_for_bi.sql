-- The zone-days that a fact refers to.
-- uses: dim_weather fact_order_lifecycle fact_delivery_attempts
SELECT *
FROM dim_weather
WHERE weather_key IN (SELECT delivery_weather_key FROM fact_order_lifecycle)
   OR weather_key IN (SELECT weather_key FROM fact_delivery_attempts)
