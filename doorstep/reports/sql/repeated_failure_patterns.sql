-- Orders by their number of different failure reasons and their most repeated one.
-- uses: bridge_order_failed_reason
SELECT reason_count, max_repeats, count(*) AS order_count, sum(failures)::BIGINT AS failed_attempts,
       count(*) / sum(count(*)) OVER () AS order_share
FROM (SELECT count(*) AS reason_count, max(occurrences) AS max_repeats, sum(occurrences) AS failures
      FROM bridge_order_failed_reason GROUP BY order_id)
GROUP BY reason_count, max_repeats
