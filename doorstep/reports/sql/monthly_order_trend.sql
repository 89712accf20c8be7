-- The headline order measures of each purchase month.
-- uses: order_measures
SELECT * EXCLUDE (cancellation_rate_pct) FROM order_measures WHERE order_month IS NOT NULL
