-- Failures per catalogued reason, and each category against its target share.
-- uses: stage_attempts
WITH catalogue AS (
    SELECT unnest(ids) AS failed_reason_id, category, target::DOUBLE AS category_target
    FROM (VALUES (['FR01', 'FR02', 'FR03', 'FR04'], 'customer', 0.70),
                 (['FR05', 'FR06', 'FR07'], 'operations', 0.25),
                 (['FR08', 'FR09'], 'external', 0.05)) categories(ids, category, target)
), counted AS (
    SELECT catalogue.*, count(attempt_id) AS failed_attempts,
           count(DISTINCT order_id) AS orders_affected
    FROM catalogue
    LEFT JOIN (SELECT * FROM stage_attempts WHERE attempt_status = 'failed')
         USING (failed_reason_id)
    GROUP BY ALL
)
SELECT failed_reason_id, category, failed_attempts, orders_affected,
       failed_attempts / nullif(sum(failed_attempts) OVER (), 0) AS reason_share,
       sum(failed_attempts) OVER (PARTITION BY category) / nullif(sum(failed_attempts) OVER (), 0)
           AS category_share,
       category_target, category_share - category_target AS category_deviation
FROM counted
