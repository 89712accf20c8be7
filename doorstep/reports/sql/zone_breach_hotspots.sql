-- The twenty zones with the most late deliveries.
-- uses: order_outcomes order_zones dim_zone
SELECT zone_label, z.dominant_state, count(*) AS total_orders,
       count(*) FILTER (is_breach) AS total_breaches, total_breaches / total_orders AS breach_rate
FROM order_outcomes JOIN order_zones USING (order_id) JOIN dim_zone z USING (zone_id)
WHERE is_delivered
GROUP BY zone_label, z.dominant_state
HAVING total_orders > 50
ORDER BY total_breaches DESC, breach_rate DESC, zone_label
LIMIT 20
