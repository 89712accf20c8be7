-- Zones with a key and a label that numbers them within their state.
-- uses: zone_centroids
SELECT zone_id, md5(zone_id) AS zone_key, centroid_lat, centroid_lng, point_count, dominant_state,
       printf('%s-%04d', dominant_state,
              row_number() OVER (PARTITION BY dominant_state ORDER BY zone_id)) AS zone_label
FROM zone_centroids
