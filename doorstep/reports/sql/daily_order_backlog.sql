-- Each state's open orders on each calendar day.
-- uses: stage_orders order_zones calendar_days
SELECT full_date AS report_date, coalesce(dominant_state, 'unmapped') AS state,
       count(*) AS open_orders,
       count(*) FILTER (handed_over_at::DATE <= full_date) AS in_transit_orders,
       count(*) FILTER (estimated_at::DATE <= full_date) AS overdue_orders,
       avg(full_date - purchased_at::DATE) AS mean_age_days
FROM stage_orders
JOIN order_zones USING (order_id)
JOIN calendar_days
  ON full_date >= purchased_at::DATE AND full_date < coalesce(delivered_at::DATE, 'infinity')
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
