-- Daily orders around each gift day, smoothed over seven rows, and the run-up's peak.
WITH series AS (
    SELECT target_date, order_purchase_timestamp::DATE AS order_date,
           (order_date - target_date)::INT AS day_offset, count(*) AS order_count
    FROM (SELECT unnest(['2017-05-14', '2017-06-12', '2017-08-13',
                         '2018-05-13', '2018-06-12', '2018-08-12'])::DATE AS target_date)
    JOIN shop_orders ON order_purchase_timestamp::DATE BETWEEN target_date - 30 AND target_date + 2
    GROUP BY ALL
), smoothed AS (
    SELECT *, if(count(*) OVER around = 7, avg(order_count) OVER around, NULL) AS smoothed_count
    FROM series
    WINDOW around AS (PARTITION BY target_date ORDER BY order_date
                      ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), peaks AS (
    SELECT target_date, first(order_date ORDER BY smoothed_count DESC, order_date) AS peak_date
    FROM smoothed
    WHERE day_offset BETWEEN -15 AND -3 AND smoothed_count IS NOT NULL
    GROUP BY target_date
)
SELECT smoothed.*, order_date IS NOT DISTINCT FROM peak_date AS is_peak
FROM smoothed LEFT JOIN peaks USING (target_date)
