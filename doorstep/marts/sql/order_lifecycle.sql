-- Each order with its outcomes, zone, weather on delivery day and item totals.
-- uses: order_outcomes order_zones stage_weather order_item_totals
SELECT order_id, customer_id, order_status, z.zone_id,
       approval_lag_hours, carrier_lag_days, transit_days, fulfillment_days, delay_days,
       transit_quality, is_breach, is_eligible, is_successful, is_unresolved,
       temp_avg_c, temp_min_c, temp_max_c, precipitation_mm, total_price, total_freight, item_count
FROM order_outcomes
JOIN order_zones z USING (order_id)
LEFT JOIN order_item_totals USING (order_id)
LEFT JOIN stage_weather w ON w.zone_id = z.zone_id AND w.weather_date = delivered_at::DATE
