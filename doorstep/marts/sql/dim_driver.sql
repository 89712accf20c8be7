-- The last version of each day, numbered, with date ranges that don't overlap.
-- uses: driver_history dim_zone
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY valid_from)::INT AS version_number
    FROM driver_history
    WHERE valid_to::DATE IS DISTINCT FROM valid_from::DATE
)
SELECT driver_id, version_number, md5(driver_id || '-' || version_number) AS driver_key,
       driver_name, vehicle_type, home_zone_id, zone_key AS home_zone_key, hire_date, driver_status,
       if(version_number = 1, hire_date, valid_from::DATE) AS row_effective_date,
       coalesce(valid_to::DATE - 1, DATE '9999-12-31') AS row_end_date,
       valid_to IS NULL AS is_current
FROM numbered LEFT JOIN dim_zone ON zone_id = home_zone_id
