-- The first thing wrong with each exported file.
SELECT file_path, feed, octet_length(file_bytes) AS size_bytes,
       CASE WHEN file_bytes IS NULL THEN 'unreadable'
            WHEN lower(file_path) NOT LIKE '%.csv' THEN 'bad_extension'
            WHEN size_bytes = 0 THEN 'empty'
            WHEN try(decode(file_bytes)) IS NULL THEN 'bad_encoding'
            WHEN regexp_matches(try(decode(file_bytes)), '^[ \t\r]*(\n|$)') THEN 'blank_header'
            ELSE 'ok' END AS verdict
FROM source_files
