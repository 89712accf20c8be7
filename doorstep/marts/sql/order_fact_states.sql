-- The fact row of each order state, with every key looked up in its dimension.
-- uses: order_states order_zones order_item_totals dim_zone dim_weather calendar_days
SELECT seen, order_id, customer_id, d.zone_key AS customer_zone_key,
       (SELECT date_key FROM calendar_days WHERE full_date = purchased_at::DATE)
           AS purchase_date_key,
       (SELECT date_key FROM calendar_days WHERE full_date = approved_at::DATE)
           AS approved_date_key,
       (SELECT date_key FROM calendar_days WHERE full_date = handed_over_at::DATE)
           AS carrier_date_key,
       (SELECT date_key FROM calendar_days WHERE full_date = delivered_at::DATE)
           AS delivered_date_key,
       (SELECT date_key FROM calendar_days WHERE full_date = estimated_at::DATE)
           AS estimated_date_key,
       w.weather_key AS delivery_weather_key, order_status, is_masked,
       approval_lag_hours, carrier_lag_days, transit_days, fulfillment_days, delay_days,
       transit_quality, is_breach, is_eligible, is_successful, is_unresolved,
       total_price, total_freight, item_count
FROM order_states
JOIN order_zones z USING (order_id)
LEFT JOIN order_item_totals USING (order_id)
LEFT JOIN dim_zone d ON d.zone_id = z.zone_id
LEFT JOIN dim_weather w ON w.zone_id = z.zone_id AND w.weather_date = delivered_at::DATE
