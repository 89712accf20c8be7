-- The drivers of the newest roster with the rules that they break.
SELECT DISTINCT
       driver_id, full_name AS driver_name, vehicle_type, zone_id AS home_zone_id, hire_date,
       driver_status,
       concat_ws(',',
           if(driver_status IN ('active', 'inactive'), NULL, 'driver_status'),
           if(vehicle_type IN ('motorcycle', 'car', 'van', 'bicycle'), NULL, 'vehicle_type'),
           if(length(zone_id) = 15, NULL, 'zone_id')) AS broken_rules,
       broken_rules = '' AS is_accepted
FROM driver_rosters
WHERE snapshot_at = (SELECT max(snapshot_at) FROM driver_rosters)
