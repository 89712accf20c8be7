-- One row per zone and day of the sound daily responses.
-- uses: sound_weather_entries
SELECT response_id, fetch_run_id, zone_id,
       try_cast(regexp_extract(unnest(entry ->> '$.daily.time[*]'), '^\d{4}-\d\d-\d\d$') AS DATE)
           AS weather_date,
       try_cast(unnest(entry ->> '$.daily.temperature_2m_mean[*]') AS DOUBLE) AS temp_avg_c,
       try_cast(unnest(entry ->> '$.daily.temperature_2m_min[*]') AS DOUBLE) AS temp_min_c,
       try_cast(unnest(entry ->> '$.daily.temperature_2m_max[*]') AS DOUBLE) AS temp_max_c,
       try_cast(unnest(entry ->> '$.daily.precipitation_sum[*]') AS DOUBLE) AS precipitation_mm
FROM sound_weather_entries
WHERE grain = 'daily'
