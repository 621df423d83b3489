WITH {{parsed_files}},
named AS (
    SELECT DISTINCT *, list_position(header, column_name) AS place
    FROM (SELECT *, unnest(header) AS column_name FROM headers WHERE NOT rewritten)
    WHERE column_name <> ''
),
feeds AS (SELECT feed, count(*) AS all_files FROM headers WHERE NOT rewritten GROUP BY feed)
SELECT feed, column_name,
    kind IS NOT NULL AS declared,
    count(*) AS files_with,
    all_files - count(*) AS files_without,
    first(file_name ORDER BY arrived_at, file_name) AS first_file,
    first(place ORDER BY arrived_at, file_name)::int AS first_position,
    count(DISTINCT place) AS positions
FROM named JOIN feeds USING (feed) LEFT JOIN declared USING (feed, column_name)
GROUP BY feed, column_name, kind, all_files
