-- The orders that match each rule, against the expected number.
-- uses: order_fact_offenders
SELECT rule, count(order_id) AS order_count, expected::BIGINT AS expected_count,
       count(order_id) = expected AS passed
FROM (VALUES ('flag_logic', 0), ('quality_vs_duration', 0), ('quality_vs_timestamps', 0),
             ('masked_rows', 0), ('terminal_keys', 0), ('unresolved', 1107),
             ('delivered_anomaly', 9), ('negative_duration', 23), ('milestone_order', 23)
     ) rules(rule, expected)
LEFT JOIN order_fact_offenders USING (rule)
GROUP BY rule, expected
