-- Each driver as in the latest roster that lists them.
SELECT driver_id, full_name AS driver_name, vehicle_type, zone_id AS home_zone_id, hire_date,
       driver_status, snapshot_at
FROM driver_rosters
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY snapshot_at DESC) = 1
