-- Orders per day, with the day's campaign, holiday and type.
-- uses: holiday_dates campaign_dates
SELECT order_date, order_count, event_name, local_name AS holiday_name,
       CASE WHEN event_name IS NOT NULL THEN 'Commercial_Event'
            WHEN local_name IS NOT NULL THEN 'Public_Holiday'
            ELSE 'Normal_Day' END AS day_type,
       order_date BETWEEN '2017-01-01' AND '2018-08-31' AS is_clean_window
FROM (SELECT order_purchase_timestamp::DATE AS order_date, count(*) AS order_count
      FROM shop_orders GROUP BY ALL)
LEFT JOIN campaign_dates ON event_date = order_date
LEFT JOIN holiday_dates ON holiday_date = order_date
