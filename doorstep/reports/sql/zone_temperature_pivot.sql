-- The top temperatures of the three densest zones with weather, side by side.
-- uses: zone_centroids stage_weather
WITH densest AS (
    SELECT list(zone_id ORDER BY point_count DESC, zone_id)[1:3] AS ids
    FROM zone_centroids
    WHERE zone_id IN (SELECT zone_id FROM stage_weather)
)
SELECT weather_date, ids[1] AS zone_1_id, ids[2] AS zone_2_id, ids[3] AS zone_3_id,
       max(temp_max_c) FILTER (zone_id = ids[1]) AS zone_1_temp_max_c,
       max(temp_max_c) FILTER (zone_id = ids[2]) AS zone_2_temp_max_c,
       max(temp_max_c) FILTER (zone_id = ids[3]) AS zone_3_temp_max_c
FROM stage_weather JOIN densest ON list_contains(ids, zone_id)
WHERE temp_max_c IS NOT NULL
GROUP BY weather_date, ids
