-- Known orders, shared out among their failure reasons by the bridge's weights.
-- uses: failed_reason_mix bridge_order_failed_reason order_outcomes order_item_totals
SELECT failed_reason_id, category,
       coalesce(sum(weight), 0) AS weighted_orders,
       coalesce(sum(weight) FILTER (is_breach), 0) AS weighted_late_orders,
       coalesce(sum(weight) FILTER (NOT is_successful), 0) AS weighted_unsuccessful_orders,
       coalesce(sum(weight * total_price), 0) AS weighted_price
FROM bridge_order_failed_reason
JOIN order_outcomes USING (order_id)
LEFT JOIN order_item_totals USING (order_id)
RIGHT JOIN failed_reason_mix USING (failed_reason_id)
GROUP BY 1, 2
