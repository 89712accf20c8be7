-- The headline attempt measures.
-- uses: stage_attempts
SELECT count(*) AS total_attempts,
       count(DISTINCT order_id) AS total_orders,
       count_if(attempt_number = 1 AND attempt_status = 'success') / nullif(total_orders, 0)
           AS first_attempt_success_rate,
       total_attempts / nullif(total_orders, 0) AS attempts_per_order,
       avg((attempt_status = 'failed')::INT) AS failure_rate
FROM stage_attempts
