-- The attempts that contradict their order or their driver's version.
-- uses: fact_delivery_attempts order_outcomes dim_driver
SELECT attempt_id, 'before_handover' AS rule, order_id, 'warn' AS level
FROM fact_delivery_attempts JOIN order_outcomes USING (order_id)
WHERE attempt_timestamp <= handed_over_at
UNION ALL
SELECT attempt_id, 'driver_not_working', order_id, 'error'
FROM fact_delivery_attempts JOIN dim_driver USING (driver_key)
WHERE driver_status <> 'active' OR hire_date > attempt_timestamp::DATE
UNION ALL
SELECT attempt_id, 'final_outcome', order_id, 'error'
FROM fact_delivery_attempts JOIN order_outcomes USING (order_id)
WHERE is_final_attempt AND (attempt_status = 'success') <> is_successful
