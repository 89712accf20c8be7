-- The attempts that violate each rule of the feed.
-- uses: stage_attempts stage_orders order_zones heavy_rain_days stage_drivers
WITH sequenced AS (
    SELECT *, attempt_status = 'success' AS succeeded,
           row_number() OVER visits AS place,
           lag(attempt_timestamp) OVER visits AS time_before,
           lead(attempt_id) OVER visits IS NULL AS is_last
    FROM stage_attempts
    WINDOW visits AS (PARTITION BY order_id ORDER BY attempt_number, attempt_id)
), counts AS (
    SELECT (SELECT count(*) FROM delivery_attempts) - count(*) AS duplicate_id,
           count(*) FILTER (attempt_status NOT IN ('success', 'failed')) AS bad_status,
           count(*) FILTER (attempt_status = 'failed' AND failed_reason_id IS NULL)
               AS failed_without_reason,
           count(failed_reason_id) FILTER (succeeded) AS success_with_reason,
           count(*) FILTER (failed_reason_id NOT SIMILAR TO 'FR0[1-9]') AS unknown_reason,
           count(*) FILTER (attempt_number <> place) AS number_gap,
           count(*) FILTER (attempt_timestamp <= time_before) AS time_not_increasing,
           count(*) FILTER (succeeded AND NOT is_last) AS success_not_last,
           count(*) FILTER (o.order_id IS NULL) AS unknown_order,
           count(*) FILTER (handed_over_at IS NULL) AS no_handover,
           count(*) FILTER (a.zone_id IS DISTINCT FROM z.zone_id) AS zone_mismatch,
           count(*) FILTER (is_last AND succeeded <> coalesce(
               order_status = 'delivered' AND delivered_at IS NOT NULL, false)) AS final_outcome,
           count(*) FILTER (succeeded AND attempt_timestamp IS DISTINCT FROM delivered_at)
               AS success_time,
           count(*) FILTER (failed_reason_id = 'FR09' AND r.zone_id IS NULL) AS weather_reason,
           count(a.driver_id) FILTER (d.driver_id IS NULL) AS unknown_driver,
           count(*) FILTER (hire_date > attempt_timestamp::DATE) AS hired_later,
           count(*) FILTER (driver_status <> 'active') AS driver_not_active,
           count(*) FILTER (a.driver_id IS NULL) AS without_driver,
           count(*) FILTER (attempt_timestamp <= handed_over_at) AS before_handover
    FROM sequenced a
    LEFT JOIN stage_orders o ON o.order_id = a.order_id
    LEFT JOIN order_zones z ON z.order_id = a.order_id
    LEFT JOIN heavy_rain_days r
           ON r.zone_id = a.zone_id AND r.weather_date = attempt_timestamp::DATE
    LEFT JOIN stage_drivers d ON d.driver_id = a.driver_id
)
SELECT rule, violations, rule NOT IN ('without_driver', 'before_handover') AS is_hard
FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(*)))
