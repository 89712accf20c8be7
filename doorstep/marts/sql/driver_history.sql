-- A version for each roster row that differs from the driver's row before it.
WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT *, [driver_status, vehicle_type, zone_id] AS tracked FROM driver_rosters)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY driver_id ORDER BY snapshot_at)
)
SELECT driver_id, snapshot_at AS valid_from,
       lead(snapshot_at) OVER (PARTITION BY driver_id ORDER BY snapshot_at) AS valid_to,
       full_name AS driver_name, vehicle_type, zone_id AS home_zone_id, hire_date, driver_status
FROM changes
