WITH {{parsed_files}}
SELECT file_name, record_no, column_name, raw_value
FROM cells
WHERE NOT rewritten AND raw_value IS NOT NULL AND value IS NULL
