-- Each zone's risk from its attempts, and the mean score of its orders under that risk.
-- uses: zone_centroids stage_attempts delivery_risk_scores
WITH risks AS (
    SELECT zone_id, count(attempt_id) AS total_attempts,
           avg((attempt_status = 'failed')::INT) AS failure_rate,
           if(total_attempts = 0, 0.10, least(greatest(failure_rate - 0.05, 0), 0.30)) AS zone_risk
    FROM zone_centroids LEFT JOIN stage_attempts USING (zone_id)
    GROUP BY zone_id
)
SELECT risks.*, count(order_id) AS scored_orders,
       avg(least(0.05 + zone_risk + 0.15 * late_days + if(is_heavy_rain, 0.20, 0) + event_bonus,
                 0.85)) FILTER (order_id IS NOT NULL) AS mean_risk_score
FROM risks LEFT JOIN delivery_risk_scores USING (zone_id)
GROUP BY ALL
