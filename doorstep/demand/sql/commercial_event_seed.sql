-- Campaign days with their campaign's tier.
-- uses: campaign_dates holiday_dates event_impact_ranking
SELECT c.*, coalesce(r.impact_tier, 'Tier_3_Neutral') AS event_tier,
       event_date IN (SELECT holiday_date FROM holiday_dates) AS is_holiday_overlap
FROM campaign_dates c
LEFT JOIN event_impact_ranking r ON r.day_type = 'Commercial_Event' AND r.name = c.event_name
