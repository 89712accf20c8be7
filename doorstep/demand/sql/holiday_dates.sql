-- One valid holiday per date, from each year's latest usable answer.
WITH answers AS (
    SELECT body
    FROM holiday_responses
    WHERE status_code = 200 AND json_array_length(try_cast(body AS JSON)) > 0
    QUALIFY row_number() OVER (
        PARTITION BY holiday_year ORDER BY fetched_at DESC, response_id DESC) = 1
), entries AS (
    SELECT try_cast(regexp_extract(entry ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS holiday_date,
           entry ->> 'localName' AS local_name,
           entry ->> 'name' AS english_name,
           entry ->> 'countryCode' AS country_code
    FROM (SELECT unnest(json_extract(body, '$[*]')) AS entry FROM answers)
)
SELECT *
FROM entries
WHERE holiday_date IS NOT NULL AND local_name IS NOT NULL AND english_name IS NOT NULL
  AND country_code = 'BR'
QUALIFY row_number() OVER (PARTITION BY holiday_date ORDER BY local_name, english_name) = 1
