-- Attempts per tier, as proposed and as they were really made.
-- uses: driver_candidates fact_delivery_attempts dim_driver zone_centroids
WITH made AS (
    SELECT CASE WHEN driver_key IS NULL THEN 'none'
                WHEN is_home_zone_driver THEN 'zone'
                WHEN home.dominant_state = here.dominant_state THEN 'state'
                ELSE 'global' END AS tier
    FROM fact_delivery_attempts a
    LEFT JOIN dim_driver d USING (driver_key)
    LEFT JOIN zone_centroids here ON here.zone_id = a.zone_id
    LEFT JOIN zone_centroids home ON home.zone_id = d.home_zone_id
), counted AS (
    SELECT tier,
           (SELECT count(*) FROM driver_candidates c WHERE c.tier = tiers.tier) AS proposed,
           (SELECT count(*) FROM made WHERE made.tier = tiers.tier) AS actual,
           (SELECT nullif(count(*), 0) FROM made) AS total
    FROM (SELECT unnest(['zone', 'state', 'global', 'none']) AS tier) tiers
)
SELECT tier, proposed AS proposed_attempts, proposed / total AS proposed_share,
       actual AS actual_attempts, actual / total AS actual_share
FROM counted
