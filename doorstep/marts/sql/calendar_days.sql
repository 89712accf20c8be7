-- Every day of the calendar with its key.
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date
FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) days(day)
