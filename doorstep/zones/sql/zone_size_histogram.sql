-- Zones by their number of points.
-- uses: zone_centroids
SELECT size_bin, bin_number, count(zone_id) AS zone_count,
       100 * count(zone_id) / nullif((SELECT count(*) FROM zone_centroids), 0) AS zone_pct
FROM (VALUES ('1-5', 1, 1, 5), ('6-10', 2, 6, 10), ('11-50', 3, 11, 50), ('51-100', 4, 51, 100),
             ('101-500', 5, 101, 500), ('501-1000', 6, 501, 1000), ('>1000', 7, 1001, NULL)
     ) bins(size_bin, bin_number, lowest, highest)
LEFT JOIN zone_centroids ON point_count BETWEEN lowest AND coalesce(highest, point_count)
GROUP BY size_bin, bin_number
