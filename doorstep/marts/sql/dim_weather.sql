-- Zone-days rated against their zone's 90th and 95th percentiles of heat and rain.
-- uses: stage_weather dim_zone calendar_days
WITH usual AS (
    SELECT zone_id, count(*) AS n_observations,
           quantile_cont(temp_avg_c, [0.9, 0.95]) AS heat,
           quantile_cont(precipitation_mm, [0.9, 0.95]) AS rain
    FROM stage_weather
    GROUP BY zone_id
)
SELECT zone_id, weather_date, md5(zone_id || '-' || weather_date) AS weather_key, zone_key,
       date_key, temp_avg_c, temp_min_c, temp_max_c, precipitation_mm, n_observations,
       CASE WHEN n_observations < 30 THEN 'Unknown'
            WHEN temp_avg_c >= round(heat[2], 6) OR precipitation_mm >= round(rain[2], 6)
                 THEN 'High'
            WHEN temp_avg_c >= round(heat[1], 6) OR precipitation_mm >= round(rain[1], 6)
                 THEN 'Medium'
            ELSE 'Low' END AS severity
FROM stage_weather
JOIN usual USING (zone_id)
LEFT JOIN dim_zone USING (zone_id)
LEFT JOIN calendar_days ON full_date = weather_date
