-- The attempts with the rules that they break.
-- uses: stage_attempts
WITH orders AS (
    SELECT order_id,
           list_sort(list(attempt_number)) = generate_series(1, count(*)) AS is_in_sequence
    FROM stage_attempts
    GROUP BY order_id
)
SELECT attempt_id, order_id, attempt_number, attempt_status,
       concat_ws(',',
           if(attempt_number < 1, 'attempt_number', NULL),
           if(attempt_status IN ('success', 'failed'), NULL, 'attempt_status'),
           if(driver_id IS NULL, 'driver_id', NULL),
           if((failed_reason_id IS NULL) = (attempt_status = 'failed'), 'reason', NULL),
           if(is_in_sequence, NULL, 'sequence'),
           if(length(zone_id) = 15, NULL, 'zone_id')) AS broken_rules,
       broken_rules = '' AS is_accepted
FROM stage_attempts JOIN orders USING (order_id)
