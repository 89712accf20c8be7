-- The entries of the sound responses, each with its zone.
-- uses: weather_entries weather_response_audit
SELECT response_id, fetch_run_id, grain, unnest(zone_ids) AS zone_id, unnest(entries) AS entry
FROM weather_entries JOIN weather_response_audit USING (response_id)
WHERE verdict = 'ok'
