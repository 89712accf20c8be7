-- Each zip with the zone that holds most of its served points.
-- uses: stage_points
SELECT zip_code_prefix, zone_id
FROM stage_points
WHERE is_served
GROUP BY zip_code_prefix, zone_id
QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, zone_id) = 1
