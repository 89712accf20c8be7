-- The last load of each zone-day.
SELECT zone_id, weather_date, temp_avg_c, temp_min_c, temp_max_c, precipitation_mm, loaded_at
FROM weather_daily
QUALIFY row_number() OVER (PARTITION BY zone_id, weather_date ORDER BY loaded_at DESC) = 1
