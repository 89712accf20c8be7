-- The ten states and quarters of delivery with the worst late rate.
-- uses: order_outcomes order_zones
SELECT dominant_state, year(delivered_at)::INT AS year, quarter(delivered_at)::INT AS quarter,
       count(*) AS delivered_orders, count_if(is_breach) / count(*) AS breach_rate
FROM order_outcomes JOIN order_zones USING (order_id)
WHERE zone_id IS NOT NULL AND delivered_at::DATE BETWEEN '2017-01-01' AND '2018-08-31'
GROUP BY ALL
HAVING delivered_orders > 100
ORDER BY breach_rate DESC, dominant_state, year, quarter
LIMIT 10
