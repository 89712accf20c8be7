-- Zips that span several zones, or whose mean point lies outside their majority zone.
-- uses: stage_points zip_zone_map
WITH zips AS (
    SELECT zip_code_prefix,
           count(DISTINCT zone_id) FILTER (is_served) AS zone_count,
           printf('g16_r%04d_c%04d', floor(16 * round(avg(latitude), 8))::BIGINT + 1440,
                  floor(16 * round(avg(longitude), 8))::BIGINT + 2880) AS mean_zone_id
    FROM stage_points
    GROUP BY zip_code_prefix
)
SELECT zip_code_prefix, zone_count, zone_id AS majority_zone_id, mean_zone_id,
       zone_id <> mean_zone_id AS rules_disagree
FROM zips JOIN zip_zone_map USING (zip_code_prefix)
WHERE zone_count > 1 OR zone_id <> mean_zone_id
