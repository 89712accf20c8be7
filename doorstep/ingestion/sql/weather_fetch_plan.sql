-- The zones without weather, ten to a batch and eight batches to a run.
-- uses: zone_centroids
WITH batches AS (
    SELECT zone_id, centroid_lat, centroid_lng,
           ceil(row_number() OVER (ORDER BY zone_id) / 10)::BIGINT AS batch_number,
           ceil(batch_number / 8)::BIGINT AS run_number
    FROM zone_centroids
    WHERE zone_id NOT IN (SELECT zone_id FROM weather_daily)
)
SELECT *, run_number = max(run_number) OVER () AS is_last_run FROM batches
