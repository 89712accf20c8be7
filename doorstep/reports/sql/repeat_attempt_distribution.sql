-- Orders by their number of attempts.
-- uses: stage_attempts
WITH per_order AS (SELECT count(*) AS attempts FROM stage_attempts GROUP BY order_id)
SELECT attempts AS attempts_per_order, count(*) AS order_count,
       count(*) / (SELECT count(*) FROM per_order) AS order_share,
       (SELECT avg((other.attempts > own.attempts)::INT) FROM per_order other) AS share_with_more
FROM per_order own
GROUP BY attempts
