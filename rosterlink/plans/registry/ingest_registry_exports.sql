WITH lines AS (
    SELECT DISTINCT file_id, line_no,
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields
    FROM registry_export_lines
    WHERE line <> '' AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
), quoted AS (
    SELECT file_id, line_no, len(fields) AS width,
        generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM lines
), cells AS (
    SELECT *, nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS text
    FROM quoted
), titles AS (
    SELECT file_id, if(lower(text) = 'current_status', 'status', lower(text)) AS title,
        min(place) AS place
    FROM cells WHERE line_no = 1 GROUP BY ALL
)
SELECT file_id, line_no,
    max(text) FILTER (title = 'registry_id') AS registry_id,
    max(text) FILTER (title = 'student_id') AS student_id,
    max(text) FILTER (title = 'surname_primary_name') AS surname_primary_name,
    max(text) FILTER (title = 'given_name') AS given_name,
    max(text) FILTER (title = 'class_of_admission') AS class_of_admission,
    max(text) FILTER (title = 'program_start_date') AS program_start_date,
    max(text) FILTER (title = 'program_end_date') AS program_end_date,
    max(text) FILTER (title = 'status') AS status,
    max(text) FILTER (title = 'last_status_change') AS last_status_change
FROM cells
SEMI JOIN (SELECT * FROM cells WHERE line_no = 1) AS header USING (file_id, width)
LEFT JOIN titles USING (file_id, place)
WHERE line_no <> 1
GROUP BY ALL
