-- The risk score of each successfully delivered order that has a zone.
-- uses: order_outcomes order_zones heavy_rain_days holiday_seed commercial_event_seed
SELECT order_id, z.zone_id,
       greatest(floor(delay_days), 0)::BIGINT AS late_days,
       r.zone_id IS NOT NULL AS is_heavy_rain,
       CASE coalesce(event_tier, holiday_impact_tier)
            WHEN 'Tier_1_Mega_Boost' THEN 0.30
            WHEN 'Tier_2_High_Boost' THEN 0.15
            ELSE 0 END::DOUBLE AS event_bonus,
       least(0.05 + 0.10 + 0.15 * late_days + if(is_heavy_rain, 0.20, 0) + event_bonus, 0.85)
           AS risk_score
FROM order_outcomes
JOIN order_zones z USING (order_id)
LEFT JOIN heavy_rain_days r ON r.zone_id = z.zone_id AND r.weather_date = delivered_at::DATE
LEFT JOIN commercial_event_seed ON event_date = delivered_at::DATE
LEFT JOIN holiday_seed ON holiday_date = delivered_at::DATE
WHERE is_successful AND z.zone_id IS NOT NULL
