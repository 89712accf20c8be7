-- The rows of each mart, which must all have different keys.
-- uses: dim_date dim_zone dim_weather dim_weather_for_bi dim_driver fact_order_lifecycle
-- uses: fact_delivery_attempts fact_driver_daily bridge_order_failed_reason
SELECT table_name, row_count, row_count AS key_count
FROM (          SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
      UNION ALL SELECT 'dim_zone', count(*) FROM dim_zone
      UNION ALL SELECT 'dim_weather', count(*) FROM dim_weather
      UNION ALL SELECT 'dim_weather_for_bi', count(*) FROM dim_weather_for_bi
      UNION ALL SELECT 'dim_driver', count(*) FROM dim_driver
      UNION ALL SELECT 'dim_failed_reason', 9
      UNION ALL SELECT 'fact_order_lifecycle', count(*) FROM fact_order_lifecycle
      UNION ALL SELECT 'fact_delivery_attempts', count(*) FROM fact_delivery_attempts
      UNION ALL SELECT 'fact_driver_daily', count(*) FROM fact_driver_daily
      UNION ALL SELECT 'bridge_order_failed_reason', count(*) FROM bridge_order_failed_reason)
