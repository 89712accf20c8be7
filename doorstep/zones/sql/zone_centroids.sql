-- Each grid cell with a served point: its middle, its points and their most frequent state.
-- uses: stage_points
SELECT zone_id,
       any_value((floor(16 * latitude) + 0.5) / 16) AS centroid_lat,
       any_value((floor(16 * longitude) + 0.5) / 16) AS centroid_lng,
       (sum(count(*)) OVER (PARTITION BY zone_id))::BIGINT AS point_count,
       state AS dominant_state
FROM stage_points
WHERE is_served
GROUP BY zone_id, state
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, state) = 1
