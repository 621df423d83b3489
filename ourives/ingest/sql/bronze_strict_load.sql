WITH {{parsed_files}},
lacking AS (
    SELECT file_name FROM headers JOIN declared USING (feed)
    WHERE NOT rewritten AND NOT list_contains(header, column_name)
),
faults AS (
    SELECT file_name, bool_or(ragged) AS ragged,
        bool_or(raw_value IS NOT NULL AND value IS NULL) AS unreadable
    FROM cells
    WHERE NOT rewritten
    GROUP BY file_name
)
SELECT file_name,
    'bronze_' || feed AS tabela,
    CASE WHEN len(lines) = 0 THEN 'empty'
         WHEN file_name IN (SELECT file_name FROM lacking) THEN 'missing_column'
         WHEN ragged THEN 'bad_field_count'
         WHEN unreadable THEN 'bad_value'
         ELSE 'loaded' END AS status,
    records,
    CASE WHEN ragged OR unreadable OR file_name IN (SELECT file_name FROM lacking) THEN 0
         ELSE records END AS rows_loaded
FROM files LEFT JOIN faults USING (file_name)
WHERE feed IS NOT NULL AND NOT rewritten
