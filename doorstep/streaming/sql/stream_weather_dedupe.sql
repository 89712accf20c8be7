-- Once every load has arrived, the stream's table equals the staged weather.
-- uses: stage_weather
SELECT * FROM stage_weather
