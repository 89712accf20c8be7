-- Holidays with the tier of their name.
-- uses: holiday_dates event_impact_ranking
SELECT h.*, coalesce(r.impact_tier, 'Tier_3_Neutral') AS holiday_impact_tier
FROM holiday_dates h
LEFT JOIN event_impact_ranking r ON r.day_type = 'Public_Holiday' AND r.name = h.local_name
