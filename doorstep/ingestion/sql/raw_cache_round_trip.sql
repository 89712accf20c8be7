-- The column profiles of the cached tables, which a faithful cache must reproduce.
WITH cells AS (
    SELECT 'weather_daily' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_daily)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'driver_rosters', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM driver_rosters)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'delivery_attempts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM delivery_attempts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), columns AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('weather_daily', 'driver_rosters', 'delivery_attempts')
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       0::BIGINT AS changed_rows
FROM columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
