-- Each campaign day with the latest campaign to start among those that cover it.
SELECT start_date + day_number::INT AS event_date, event_name
FROM (SELECT *, unnest(generate_series(0, end_date - start_date)) AS day_number
      FROM commercial_events)
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY start_date DESC, event_name) = 1
