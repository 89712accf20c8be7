-- What the accepted fetch runs add to each zone's weather.
-- uses: zone_centroids stage_attempts ingest_weather_runs weather_response_days
WITH loads AS (
    SELECT * FROM weather_daily
    UNION ALL BY NAME
    SELECT d.*, fetched_at AS loaded_at
    FROM weather_response_days d JOIN weather_responses USING (response_id)
    WHERE d.fetch_run_id IN (SELECT fetch_run_id FROM ingest_weather_runs)
), winners AS (
    SELECT *, bool_or(fetch_run_id IS NULL) OVER (PARTITION BY zone_id, weather_date) AS had
    FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, weather_date ORDER BY loaded_at DESC, fetch_run_id DESC NULLS LAST
    ) = 1
), days AS (
    SELECT *, count(*) OVER z >= 30 AND (
               temp_avg_c >= round(quantile_cont(temp_avg_c, 0.95) OVER z, 6)
               OR precipitation_mm >= round(quantile_cont(precipitation_mm, 0.95) OVER z, 6)
           ) AS is_high
    FROM winners
    WINDOW z AS (PARTITION BY zone_id)
), visits AS (
    SELECT zone_id, attempt_timestamp::DATE AS weather_date, count(*) AS attempts
    FROM stage_attempts GROUP BY ALL
)
SELECT zone_id,
       CASE WHEN bool_or(had) THEN 'landed' WHEN count(had) > 0 THEN 'fetched'
            ELSE 'pending' END AS fetch_state,
       count(*) FILTER (had) AS days_before, count(had) AS days_after,
       count(fetch_run_id) AS fetched_days, count(*) FILTER (is_high) AS high_days,
       coalesce(sum(attempts) FILTER (NOT had), 0)::BIGINT AS attempts_gained
FROM zone_centroids LEFT JOIN days USING (zone_id) LEFT JOIN visits USING (zone_id, weather_date)
GROUP BY zone_id
