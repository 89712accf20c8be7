-- Drivers by month of hire and vehicle type.
-- uses: stage_drivers
SELECT strftime(hire_date, '%Y-%m') AS hire_month, vehicle_type, count(*) AS driver_count,
       (sum(count(*)) OVER (PARTITION BY hire_month))::BIGINT AS month_driver_count
FROM stage_drivers
GROUP BY hire_month, vehicle_type
