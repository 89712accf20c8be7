-- The sound hourly responses reduced to days.
-- uses: sound_weather_entries
WITH hours AS (
    SELECT response_id, zone_id,
           try_strptime(unnest(entry ->> '$.hourly.time[*]'), '%Y-%m-%dT%H:%M') AS moment,
           try_cast(unnest(entry ->> '$.hourly.temperature_2m[*]') AS DOUBLE) AS temperature,
           try_cast(unnest(entry ->> '$.hourly.precipitation[*]') AS DOUBLE) AS rain
    FROM sound_weather_entries
    WHERE grain = 'hourly'
)
SELECT response_id, zone_id, moment::DATE AS weather_date, count(*) AS hour_count,
       max(temperature) AS temp_max_c, min(temperature) AS temp_min_c,
       round(sum(rain), 2) AS precipitation_mm,
       max(rain) FILTER (moment::TIME = '15:00') AS precipitation_at_15_mm
FROM hours
WHERE moment IS NOT NULL
GROUP BY ALL
