-- What each run of daily requests asked for and got.
-- uses: weather_response_audit weather_response_days
WITH runs AS (
    SELECT fetch_run_id, count(*) AS responses,
           count(*) FILTER (status_code = 429) AS rate_limited,
           len(list_distinct(flatten(list(zone_ids)))) AS asked,
           len(list_distinct(flatten(list(if(verdict = 'ok', zone_ids, []))))) AS got
    FROM weather_responses JOIN weather_response_audit USING (response_id)
    WHERE grain = 'daily'
    GROUP BY fetch_run_id
)
SELECT fetch_run_id, responses, rate_limited,
       asked AS zones_requested, got AS zones_succeeded, asked - got AS zones_failed,
       (SELECT count(*) FROM weather_response_days d WHERE d.fetch_run_id = runs.fetch_run_id)
           AS raw_rows
FROM runs
