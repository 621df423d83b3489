WITH {{parsed_files}}
SELECT file_name,
    first(file_name) OVER (PARTITION BY file_text ORDER BY arrived_at, file_name) AS original_file,
    records AS data_lines,
    feed IS NOT NULL
        AND row_number() OVER (PARTITION BY file_text, feed ORDER BY arrived_at, file_name) > 1
        AS loads_twice
FROM files
WHERE NOT rewritten AND records > 0
QUALIFY original_file <> file_name
