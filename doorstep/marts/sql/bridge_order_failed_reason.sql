-- Each order's catalogued failure reasons, weighted to add up to 1.
-- uses: stage_attempts
SELECT order_id, failed_reason_id, md5(failed_reason_id) AS failed_reason_key,
       count(*) AS occurrences,
       min(attempt_number) AS first_attempt_number,
       max(attempt_number) AS last_attempt_number,
       1 / count(*) OVER (PARTITION BY order_id) AS weight
FROM stage_attempts
WHERE attempt_status = 'failed' AND failed_reason_id SIMILAR TO 'FR0[1-9]'
GROUP BY order_id, failed_reason_id
