-- Which of the nine feeds each drop has in a usable file.
-- uses: source_file_audit
WITH expected AS (
    SELECT DISTINCT drop_id,
           unnest(['orders', 'order_items', 'customers', 'geolocation', 'payments', 'reviews',
                   'products', 'sellers', 'categories']) AS feed
    FROM source_files
), found AS (
    SELECT drop_id, feed, count(file_path) AS file_count,
           CASE WHEN file_count = 0 THEN 'absent'
                WHEN bool_or(verdict = 'ok') THEN 'present'
                ELSE 'broken' END AS feed_state
    FROM expected
    LEFT JOIN source_files USING (drop_id, feed)
    LEFT JOIN source_file_audit USING (file_path, feed)
    GROUP BY drop_id, feed
)
SELECT *, bool_and(feed_state = 'present') OVER (PARTITION BY drop_id) AS is_drop_complete
FROM found
