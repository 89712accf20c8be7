-- The calendar with holidays, campaigns and their tiers.
-- uses: calendar_days holiday_seed commercial_event_seed
SELECT date_key, full_date,
       dayofweek(full_date)::INT AS day_of_week,
       month(full_date)::INT AS month,
       quarter(full_date)::INT AS quarter,
       year(full_date)::INT AS year,
       isodow(full_date) >= 6 AS is_weekend,
       holiday_date IS NOT NULL AS is_holiday,
       local_name AS holiday_name,
       coalesce(holiday_impact_tier, 'Tier_3_Neutral') AS holiday_impact_tier,
       event_date IS NOT NULL AS is_commercial_event,
       event_name,
       coalesce(event_tier, 'Tier_3_Neutral') AS event_tier,
       date_key BETWEEN 20170101 AND 20180831 AS is_clean_window
FROM calendar_days
LEFT JOIN holiday_seed ON holiday_date = full_date
LEFT JOIN commercial_event_seed ON event_date = full_date
