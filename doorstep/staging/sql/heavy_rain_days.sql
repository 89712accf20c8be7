-- The zone-days whose last load shows more than 20 mm of rain.
-- uses: stage_weather
SELECT zone_id, weather_date, precipitation_mm FROM stage_weather WHERE precipitation_mm > 20
