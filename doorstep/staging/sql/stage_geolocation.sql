-- The southernmost, then westernmost, point of each zip.
-- uses: stage_points
SELECT zip_code_prefix, latitude, longitude, city, state
FROM stage_points
QUALIFY row_number() OVER (
    PARTITION BY zip_code_prefix ORDER BY latitude, longitude, city, state) = 1
