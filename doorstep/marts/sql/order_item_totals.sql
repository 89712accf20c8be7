-- Price, freight and items per order.
-- uses: stage_order_items
SELECT order_id, sum(price)::DECIMAL(18, 2) AS total_price,
       sum(freight_value)::DECIMAL(18, 2) AS total_freight, count(*) AS item_count
FROM stage_order_items
GROUP BY order_id
