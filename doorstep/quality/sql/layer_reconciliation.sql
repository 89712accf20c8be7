-- The attempt and driver facts against their inputs.
-- uses: stage_attempts fact_delivery_attempts fact_driver_daily driver_calendar_coverage
WITH versioned AS (
    SELECT * FROM fact_delivery_attempts WHERE version_number IS NOT NULL
), checks(check_name, fact, source) AS (
    SELECT 'attempt_rows', count(*), (SELECT count(*) FROM stage_attempts)
    FROM fact_delivery_attempts
    UNION ALL
    SELECT 'attempt_ids', count(DISTINCT attempt_id), (SELECT count(*) FROM stage_attempts)
    FROM fact_delivery_attempts
    UNION ALL
    SELECT 'driver_day_rows', count(*), (SELECT sum(expected_days) FROM driver_calendar_coverage)
    FROM fact_driver_daily
    UNION ALL
    SELECT 'driver_day_attempts', sum(total_attempts), (SELECT count(*) FROM versioned)
    FROM fact_driver_daily
    UNION ALL
    SELECT 'driver_day_successes', sum(successful_attempts),
           (SELECT count(*) FROM versioned WHERE attempt_status = 'success')
    FROM fact_driver_daily
)
SELECT check_name, coalesce(fact, 0)::BIGINT AS fact_value,
       coalesce(source, 0)::BIGINT AS source_value,
       fact_value - source_value AS difference, difference = 0 AS passed
FROM checks
