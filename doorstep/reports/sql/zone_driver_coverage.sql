-- The ten zones with the most orders among those with resident drivers.
-- uses: order_zones stage_drivers zone_centroids
SELECT zone_id, order_count, driver_count, order_count / driver_count AS orders_per_driver,
       point_count / (SELECT sum(point_count) FROM zone_centroids) AS point_share
FROM zone_centroids
JOIN (SELECT zone_id, count(*) AS order_count FROM order_zones GROUP BY ALL) USING (zone_id)
JOIN (SELECT home_zone_id AS zone_id, count(*) AS driver_count FROM stage_drivers GROUP BY ALL)
     USING (zone_id)
ORDER BY order_count DESC, zone_id
LIMIT 10
