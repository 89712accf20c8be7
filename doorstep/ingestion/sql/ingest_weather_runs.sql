-- The days of the fetch runs that have no invalid or repeated row.
-- uses: weather_response_days
WITH accepted AS (
    SELECT fetch_run_id
    FROM weather_response_days
    GROUP BY fetch_run_id
    HAVING count(DISTINCT (zone_id, weather_date)) = count(*)
       AND count(*) FILTER (zone_id IS NULL OR weather_date IS NULL OR length(zone_id) <> 15
                            OR temp_avg_c NOT BETWEEN -10 AND 50
                            OR temp_min_c NOT BETWEEN -15 AND 45
                            OR temp_max_c NOT BETWEEN -10 AND 55
                            OR precipitation_mm < 0) = 0
)
SELECT * EXCLUDE (response_id), 'archive' AS provider
FROM weather_response_days JOIN accepted USING (fetch_run_id)
