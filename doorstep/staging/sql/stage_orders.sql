-- Orders with each milestone named for what happened at it.
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS purchased_at,
       order_approved_at AS approved_at,
       order_delivered_carrier_date AS handed_over_at,
       order_delivered_customer_date AS delivered_at,
       order_estimated_delivery_date AS estimated_at
FROM shop_orders
