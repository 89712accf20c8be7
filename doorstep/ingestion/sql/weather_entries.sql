-- Each response with its entries, and the series that its grain requires.
SELECT *,
       CASE json_type(document)
            WHEN 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN 'OBJECT' THEN if(len(json_keys(document)) = 0, [], [document]) END AS entries,
       if(grain = 'daily',
          ['time', 'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean',
           'precipitation_sum'],
          ['time', 'temperature_2m', 'precipitation']) AS series
FROM (SELECT *, try_cast(body AS JSON) AS document FROM weather_responses)
