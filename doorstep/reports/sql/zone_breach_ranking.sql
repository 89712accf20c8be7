-- The twenty zones with the highest late share in the clean window.
-- uses: order_outcomes order_zones
SELECT zone_id, dominant_state, count(*) AS delivered_orders,
       round(avg(100 * is_breach::INT), 2) AS breach_rate_pct,
       round(avg(transit_days), 2) AS avg_transit_days
FROM order_outcomes JOIN order_zones USING (order_id)
WHERE is_bought_in_window AND is_delivered
GROUP BY ALL
HAVING delivered_orders >= 30
ORDER BY breach_rate_pct DESC, zone_id NULLS LAST
LIMIT 20
