-- Each table's latest run and the state of its lock at the start of 2019.
-- uses: load_ledger
SELECT source_name, table_name, run_id, run_status, started_at,
       if(run_status = 'running',
          date_diff('microsecond', started_at, TIMESTAMP '2019-01-01') / 60e6, NULL) AS age_minutes,
       CASE WHEN run_status <> 'running' THEN 'free'
            WHEN age_minutes < 5 THEN 'locked'
            ELSE 'stale' END AS lock_state
FROM load_ledger
QUALIFY row_number() OVER (
    PARTITION BY source_name, table_name ORDER BY started_at DESC, run_id DESC) = 1
