-- Campaigns and holidays against the mean of normal days, in the clean window.
-- uses: daily_order_counts
WITH days AS (
    SELECT * FROM daily_order_counts WHERE is_clean_window
), compared AS (
    SELECT day_type,
           if(day_type = 'Commercial_Event', event_name, holiday_name) AS name,
           count(*) AS day_count,
           avg(order_count) AS avg_orders,
           (SELECT avg(order_count) FROM days WHERE day_type = 'Normal_Day') AS baseline_orders
    FROM days
    WHERE day_type <> 'Normal_Day'
    GROUP BY 1, 2
)
SELECT *,
       round(100 * (avg_orders - baseline_orders) / baseline_orders, 6) AS pct_vs_baseline,
       CASE WHEN pct_vs_baseline >= 50 THEN 'Tier_1_Mega_Boost'
            WHEN pct_vs_baseline >= 15 THEN 'Tier_2_High_Boost'
            WHEN pct_vs_baseline < -50 THEN 'Tier_5_Severe_Drop'
            WHEN pct_vs_baseline < -15 THEN 'Tier_4_Mild_Drop'
            ELSE 'Tier_3_Neutral' END AS impact_tier,
       row_number() OVER (ORDER BY avg_orders DESC, day_type, name)::INT AS impact_rank
FROM compared
