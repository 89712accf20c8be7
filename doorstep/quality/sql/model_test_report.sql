-- The failures of each declared model test.
-- uses: fact_order_lifecycle order_lifecycle order_item_totals stage_weather dim_weather
-- uses: dim_driver fact_delivery_attempts fact_driver_daily
WITH results(test_kind, model_name, column_name, failures) AS (
    SELECT 'unique', 'fact_order_lifecycle', 'order_id', count(*)
    FROM (SELECT 1 FROM fact_order_lifecycle GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'dim_weather', 'weather_key', count(*)
    FROM (SELECT 1 FROM dim_weather GROUP BY weather_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'fact_delivery_attempts', 'attempt_number', count(*)
    FROM (SELECT 1 FROM fact_delivery_attempts
          GROUP BY order_id, attempt_number HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'stage_weather', 'temp_avg_c', count(*)
    FROM stage_weather WHERE temp_avg_c IS NULL
    UNION ALL
    SELECT 'not_null', 'fact_delivery_attempts', 'attempt_date_key', count(*)
    FROM fact_delivery_attempts WHERE attempt_date_key IS NULL
    UNION ALL
    SELECT 'not_null', 'fact_delivery_attempts', 'zone_key', count(*)
    FROM fact_delivery_attempts WHERE zone_key IS NULL
    UNION ALL
    SELECT 'not_null', 'fact_delivery_attempts', 'driver_key', count(*)
    FROM fact_delivery_attempts WHERE driver_key IS NULL
    UNION ALL
    SELECT 'not_null', 'order_lifecycle', 'temp_avg_c', count(*)
    FROM order_lifecycle WHERE order_status = 'delivered' AND temp_avg_c IS NULL
    UNION ALL
    SELECT 'accepted_values', 'order_lifecycle', 'order_status', count(*)
    FROM order_lifecycle
    WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced',
                               'processing', 'created', 'approved')
    UNION ALL
    SELECT 'accepted_values', 'dim_driver', 'driver_status', count(*)
    FROM dim_driver WHERE driver_status NOT IN ('active', 'inactive')
    UNION ALL
    SELECT 'accepted_values', 'fact_delivery_attempts', 'attempt_status', count(*)
    FROM fact_delivery_attempts WHERE attempt_status NOT IN ('success', 'failed')
    UNION ALL
    SELECT 'relationships', 'order_item_totals', 'order_id', count(*)
    FROM order_item_totals ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'relationships', 'fact_delivery_attempts', 'order_id', count(*)
    FROM fact_delivery_attempts ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'relationships', 'fact_delivery_attempts', 'weather_key', count(weather_key)
    FROM fact_delivery_attempts ANTI JOIN dim_weather USING (weather_key)
    UNION ALL
    SELECT 'expression', 'dim_driver', 'row_effective_date', count(*)
    FROM dim_driver WHERE row_effective_date > row_end_date
    UNION ALL
    SELECT 'expression', 'fact_delivery_attempts', 'failed_reason_key', count(*)
    FROM fact_delivery_attempts WHERE (failed_reason_key IS NULL) = (attempt_status = 'failed')
    UNION ALL
    SELECT 'range', 'fact_driver_daily', 'success_rate', count(*)
    FROM fact_driver_daily WHERE success_rate NOT BETWEEN 0 AND 1
)
SELECT *,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN model_name || '.' || column_name
                 IN ('fact_delivery_attempts.driver_key', 'order_lifecycle.temp_avg_c') THEN 'warn'
            ELSE 'error' END AS test_status
FROM results
