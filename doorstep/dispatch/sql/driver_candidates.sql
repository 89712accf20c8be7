-- Each attempt's nearest tier with an eligible driver, and all the eligible drivers in it.
-- uses: stage_attempts stage_drivers zone_centroids
WITH nearest AS (
    SELECT attempt_id, d.driver_id,
           CASE WHEN d.driver_id IS NULL THEN 4
                WHEN d.home_zone_id = a.zone_id THEN 1
                WHEN home.dominant_state = here.dominant_state THEN 2
                ELSE 3 END AS reach
    FROM stage_attempts a
    LEFT JOIN (SELECT * FROM stage_drivers WHERE driver_status = 'active') d
           ON d.hire_date <= attempt_timestamp::DATE
    LEFT JOIN zone_centroids here ON here.zone_id = a.zone_id
    LEFT JOIN zone_centroids home ON home.zone_id = d.home_zone_id
    QUALIFY reach = min(reach) OVER (PARTITION BY attempt_id)
)
SELECT attempt_id, ['zone', 'state', 'global', 'none'][reach] AS tier,
       count(driver_id) AS candidate_count, list(driver_id) AS candidates
FROM nearest
GROUP BY attempt_id, reach
