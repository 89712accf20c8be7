-- Each run's first message and its last end.
WITH starts AS (
    SELECT * FROM load_events
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY logged_at, source_name, table_name, load_mode) = 1
), ends AS (
    SELECT * FROM load_events
    WHERE run_status IN ('success', 'failed')
    QUALIFY row_number() OVER (
        PARTITION BY run_id
        ORDER BY logged_at DESC, run_status, row_count DESC NULLS LAST,
                 error_message DESC NULLS LAST) = 1
)
SELECT run_id, s.source_name, s.table_name, s.load_mode,
       coalesce(e.run_status, 'running') AS run_status, e.row_count, e.error_message,
       s.logged_at AS started_at, e.logged_at AS finished_at
FROM starts s LEFT JOIN ends e USING (run_id)
