-- Order items with amounts in whole cents, taken from each number as it is written.
SELECT order_id, order_item_id, product_id, seller_id,
       shipping_limit_date AS shipping_limit_at,
       price::VARCHAR::DECIMAL(18, 2) AS price,
       freight_value::VARCHAR::DECIMAL(18, 2) AS freight_value
FROM order_items
