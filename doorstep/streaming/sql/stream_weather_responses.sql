-- The weather landed for each zone once every response has arrived.
-- uses: weather_response_days
SELECT zone_id, count(DISTINCT response_id) AS responses, count(*) AS landed_rows,
       count(DISTINCT weather_date) AS distinct_days,
       min(weather_date) AS first_date, max(weather_date) AS last_date,
       sum(precipitation_mm) AS total_precipitation_mm
FROM weather_response_days
WHERE zone_id IS NOT NULL
GROUP BY zone_id
