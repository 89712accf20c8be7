-- Each zone's two coordinates farthest from its centre, and its mean radius.
-- uses: stage_points zone_centroids
WITH measured AS (
    SELECT zone_id, latitude, longitude,
           sin(radians(latitude - centroid_lat) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(centroid_lat))
               * sin(radians(longitude - centroid_lng) / 2) ** 2 AS haversine,
           2 * 6371 * atan2(sqrt(haversine), sqrt(1 - haversine)) AS distance_km
    FROM (SELECT DISTINCT zone_id, latitude, longitude FROM stage_points WHERE is_served)
    JOIN zone_centroids USING (zone_id)
)
SELECT zone_id,
       row_number() OVER (PARTITION BY zone_id
                          ORDER BY round(distance_km, 6) DESC, latitude, longitude)::INT
           AS far_rank,
       latitude, longitude, distance_km,
       count(*) OVER (PARTITION BY zone_id) AS coordinate_count,
       avg(distance_km) OVER (PARTITION BY zone_id) AS mean_radius_km
FROM measured
QUALIFY far_rank <= 2
