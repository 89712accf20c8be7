-- The pairs of history versions that share a day when their times are cut to dates.
-- uses: driver_history
WITH ranges AS (
    SELECT driver_id, valid_from,
           if(valid_from = min(valid_from) OVER (PARTITION BY driver_id),
              hire_date, valid_from::DATE) AS first_day,
           coalesce(valid_to::DATE, DATE '9999-12-31') AS last_day
    FROM driver_history
)
SELECT driver_id, earlier.valid_from AS earlier_valid_from, later.valid_from AS later_valid_from,
       greatest(earlier.first_day, later.first_day) AS overlap_start,
       least(earlier.last_day, later.last_day) AS overlap_end
FROM ranges earlier JOIN ranges later USING (driver_id)
WHERE earlier.valid_from < later.valid_from AND overlap_start <= overlap_end
