-- Every address coordinate with its repaired zip, its zone and whether it is served.
SELECT repeat('0', 5 - length(zip)) || zip AS zip_code_prefix,
       geolocation_lat AS latitude,
       geolocation_lng AS longitude,
       geolocation_city AS city,
       geolocation_state AS state,
       printf('g16_r%04d_c%04d', floor(16 * latitude)::BIGINT + 1440,
              floor(16 * longitude)::BIGINT + 2880) AS zone_id,
       latitude BETWEEN -35 AND 5 AND longitude BETWEEN -75 AND -30 AS is_served
FROM (SELECT *, regexp_replace(trim(geolocation_zip_code_prefix, ' '), '\.0$', '') AS zip
      FROM geo_points)
