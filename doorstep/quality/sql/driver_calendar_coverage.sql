-- Each driver version's days in the daily fact, against the calendar days it covers.
-- uses: dim_driver fact_driver_daily
SELECT driver_id, version_number,
       greatest(0, least(row_end_date, DATE '2018-12-31')
                   - greatest(row_effective_date, DATE '2016-01-01') + 1) AS expected_days,
       coalesce(found, 0) AS actual_days,
       coalesce(active, 0) AS active_days,
       count(*) FILTER (is_current) OVER (PARTITION BY driver_id) AS current_versions,
       actual_days = expected_days AND current_versions = 1 AS passed
FROM dim_driver
LEFT JOIN (SELECT driver_key, count(*) AS found, count(*) FILTER (is_active_day) AS active
           FROM fact_driver_daily GROUP BY driver_key) USING (driver_key)
