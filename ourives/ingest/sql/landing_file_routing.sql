WITH {{parsed_files}}
SELECT file_name, feed AS feed_by_glob, feed_by_prefix, strlen(file_text) AS size_bytes,
    records AS data_lines
FROM files
WHERE NOT rewritten
