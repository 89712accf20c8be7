-- Daily order volume by type of day, in the clean window.
-- uses: daily_order_counts
SELECT day_type, count(*) AS day_count, avg(order_count) AS mean_orders,
       median(order_count) AS median_orders, max(order_count) AS max_orders
FROM daily_order_counts
WHERE is_clean_window
GROUP BY day_type
