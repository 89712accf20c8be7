-- Each order's zone, or the reason why it has none.
-- uses: stage_customers zip_zone_map zone_centroids
SELECT o.order_id, c.zip_code_prefix, m.zone_id, z.dominant_state,
       CASE WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN c.zip_code_prefix IS NULL THEN 'no_zip'
            WHEN m.zone_id IS NULL THEN 'unknown_zip'
            ELSE 'mapped' END AS mapping_status
FROM shop_orders o
LEFT JOIN stage_customers c ON c.customer_id = o.customer_id
LEFT JOIN zip_zone_map m ON m.zip_code_prefix = c.zip_code_prefix
LEFT JOIN zone_centroids z ON z.zone_id = m.zone_id
