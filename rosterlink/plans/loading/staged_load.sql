-- uses: unstored_people, staged_applications, unstored_records
WITH people AS (
    SELECT student_id, fits AND count(*) OVER (PARTITION BY student_id) = 1 AS good
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, source_row) FROM unstored_people)
), known AS (
    SELECT student_id FROM students
    UNION ALL
    SELECT student_id FROM people WHERE NOT EXISTS (FROM people WHERE NOT good)
), applied AS (
    SELECT staged.fits AND NOT staged.is_stored AND student_id IN (FROM known)
        AND count(*) OVER (PARTITION BY student_id, application_term) = 1 AS good
    FROM staged_applications
), records AS (
    SELECT fits AND (student_id IS NULL OR student_id IN (FROM known))
        AND count(*) OVER (PARTITION BY registry_id) = 1 AS good
    FROM unstored_records
), tallies(target_table, offered_rows, bad_rows, rows_before) AS (
    SELECT 'students', count(*), count(*) FILTER (NOT good), (SELECT count(*) FROM students)
    FROM people
    UNION ALL
    SELECT 'applications', count(*), count(*) FILTER (NOT good), (SELECT count(*) FROM applications)
    FROM applied
    UNION ALL
    SELECT 'registry_records', count(*), count(*) FILTER (NOT good),
        (SELECT count(*) FROM registry_records)
    FROM records
)
SELECT target_table, offered_rows, bad_rows, if(bad_rows = 0, 'loaded', 'rejected') AS outcome,
    rows_before + if(bad_rows = 0, offered_rows, 0) AS rows_after
FROM tallies
