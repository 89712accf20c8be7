-- Each driver's attempts per day once every message has arrived.
-- uses: stage_attempts
SELECT driver_id, attempt_timestamp::DATE AS attempt_date, count(*) AS total_attempts,
       count(*) FILTER (attempt_status = 'success') AS successful_attempts,
       count(*) FILTER (attempt_status = 'failed') AS failed_attempts
FROM stage_attempts
WHERE driver_id IS NOT NULL
GROUP BY ALL
