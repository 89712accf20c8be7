-- The rows of the attempt fact whose order is unknown.
-- uses: fact_delivery_attempts
SELECT * FROM fact_delivery_attempts WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
