-- The twenty drivers with over a hundred attempts and the lowest success rate.
-- uses: fact_driver_daily
SELECT driver_id, sum(f.total_attempts)::BIGINT AS total_attempts,
       sum(successful_attempts) / sum(f.total_attempts) AS success_rate,
       sum(zones_covered) / count_if(is_active_day) AS zones_per_active_day
FROM fact_driver_daily f
GROUP BY driver_id
HAVING sum(f.total_attempts) > 100
ORDER BY 3, driver_id
LIMIT 20
