-- The failures of each test of the staged sources.
-- uses: stage_orders stage_order_items stage_customers stage_drivers stage_attempts
-- uses: stage_geolocation stage_weather
WITH results(test_kind, model_name, column_name, failures) AS (
    SELECT 'not_null', 'stage_customers', 'customer_id', count(*)
    FROM stage_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'not_null', 'stage_geolocation', 'zip_code_prefix', count(*)
    FROM stage_geolocation WHERE zip_code_prefix IS NULL
    UNION ALL
    SELECT 'unique', 'stage_geolocation', 'zip_code_prefix', count(*)
    FROM (SELECT 1 FROM stage_geolocation GROUP BY zip_code_prefix HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'stage_weather', 'zone_id', count(*)
    FROM stage_weather WHERE zone_id IS NULL
    UNION ALL
    SELECT 'not_null', 'stage_weather', 'weather_date', count(*)
    FROM stage_weather WHERE weather_date IS NULL
    UNION ALL
    SELECT 'unique', 'stage_weather', 'weather_date', count(*)
    FROM (SELECT 1 FROM stage_weather GROUP BY zone_id, weather_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'stage_orders', 'order_id', count(*)
    FROM (SELECT 1 FROM stage_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'stage_orders', 'order_id', count(*)
    FROM stage_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'accepted_values', 'stage_orders', 'order_status', count(*)
    FROM stage_orders
    WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced',
                               'processing', 'created', 'approved')
    UNION ALL
    SELECT 'relationships', 'stage_orders', 'customer_id', count(*)
    FROM stage_orders ANTI JOIN stage_customers USING (customer_id)
    UNION ALL
    SELECT 'unique', 'stage_order_items', 'order_item_id', count(*)
    FROM (SELECT 1 FROM stage_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'stage_order_items', 'order_id', count(*)
    FROM stage_order_items WHERE order_id IS NULL
    UNION ALL
    SELECT 'unique', 'stage_customers', 'customer_id', count(*)
    FROM (SELECT 1 FROM stage_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'stage_customers', 'zip_code_prefix', count(*)
    FROM stage_customers WHERE zip_code_prefix IS NULL
    UNION ALL
    SELECT 'accepted_values', 'stage_drivers', 'driver_status', count(*)
    FROM stage_drivers WHERE driver_status NOT IN ('active', 'inactive')
    UNION ALL
    SELECT 'accepted_values', 'stage_drivers', 'vehicle_type', count(*)
    FROM stage_drivers WHERE vehicle_type NOT IN ('motorcycle', 'car', 'van', 'bicycle')
    UNION ALL
    SELECT 'unique', 'stage_attempts', 'attempt_id', count(*)
    FROM (SELECT 1 FROM stage_attempts GROUP BY attempt_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values', 'stage_attempts', 'failed_reason_id', count(*)
    FROM stage_attempts WHERE failed_reason_id NOT SIMILAR TO 'FR0[1-9]'
    UNION ALL
    SELECT 'relationships', 'stage_attempts', 'driver_id', count(driver_id)
    FROM stage_attempts ANTI JOIN stage_drivers USING (driver_id)
)
SELECT *,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN column_name = 'zip_code_prefix' THEN 'warn'
            ELSE 'error' END AS test_status
FROM results
