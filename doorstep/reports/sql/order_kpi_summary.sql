-- The headline order measures of the clean window.
-- uses: order_measures
SELECT * EXCLUDE (order_month) FROM order_measures WHERE order_month IS NULL
