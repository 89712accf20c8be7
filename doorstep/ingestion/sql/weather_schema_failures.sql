-- The landed weather rows that fail each check, per zone-day.
WITH checked AS (
    SELECT zone_id, weather_date,
           [if(temp_avg_c NOT BETWEEN -10 AND 50, 'temp_avg_range', NULL),
            if(temp_min_c NOT BETWEEN -15 AND 45, 'temp_min_range', NULL),
            if(temp_max_c NOT BETWEEN -10 AND 55, 'temp_max_range', NULL),
            if(precipitation_mm < 0, 'precipitation_range', NULL),
            if(length(zone_id) <> 15, 'zone_id_length', NULL),
            if(provider <> 'archive', 'provider', NULL),
            if(count(*) OVER (PARTITION BY zone_id, weather_date) > 1, 'duplicate', NULL)] AS failed
    FROM weather_daily
)
SELECT zone_id, weather_date, check_name, count(*) AS failing_rows
FROM (SELECT zone_id, weather_date, unnest(failed) AS check_name FROM checked)
WHERE check_name IS NOT NULL
GROUP BY ALL
