WITH {{parsed_files}},
earlier AS (SELECT file_name, line FROM lines WHERE record_no > 0 AND NOT rewritten),
later AS (SELECT file_name, line FROM lines WHERE record_no > 0 AND rewritten),
fates AS (
    SELECT 'kept' AS fate, * FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT 'dropped', * FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT file_name,
    count(*) FILTER (fate = 'kept') AS lines_kept,
    count(*) FILTER (fate = 'added') AS lines_added,
    count(*) FILTER (fate = 'dropped') AS lines_dropped
FROM landing_rewrites LEFT JOIN fates USING (file_name)
GROUP BY file_name
