-- The first thing wrong with each weather response.
-- uses: weather_entries
WITH blocks AS (
    SELECT response_id, generate_subscripts(entries, 1) AS place, series,
           json_extract(unnest(entries), '$.' || grain) AS block
    FROM weather_entries
), entry_faults AS (
    SELECT response_id,
           bool_or(json_type(block) IS DISTINCT FROM 'OBJECT') AS lacks_key,
           bool_or(json_type(block, '$.' || name) IS DISTINCT FROM 'ARRAY')
               OR count(DISTINCT json_array_length(block, '$.' || name)) > 1 AS has_bad_series
    FROM (SELECT *, unnest(series) AS name FROM blocks)
    GROUP BY response_id, place
)
SELECT response_id,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN entries IS NULL THEN 'bad_json'
            WHEN len(entries) = 0 THEN 'empty'
            WHEN len(entries) <> len(zone_ids) THEN 'count_mismatch'
            WHEN response_id IN (SELECT response_id FROM entry_faults WHERE lacks_key)
                 THEN 'missing_key'
            WHEN response_id IN (SELECT response_id FROM entry_faults WHERE has_bad_series)
                 THEN 'bad_series'
            ELSE 'ok' END AS verdict,
       len(zone_ids)::INT AS zones_requested,
       if(status_code = 200, len(entries), NULL)::INT AS entry_count,
       coalesce(status_code IN (429, 500, 502, 503, 504), true) AS is_retryable
FROM weather_entries
