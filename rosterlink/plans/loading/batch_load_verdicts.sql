-- uses: unstored_people, staged_applications, unstored_records
WITH people AS (
    SELECT batch_id, student_id,
        fits AND count(*) OVER (PARTITION BY batch_id, student_id) = 1 AS good
    FROM (SELECT DISTINCT * EXCLUDE (source_row) FROM unstored_people)
), added AS (
    SELECT * FROM people QUALIFY bool_and(good) OVER (PARTITION BY batch_id)
), judged(target_table, batch_id, good) AS (
    SELECT 'students', batch_id, good FROM people
    UNION ALL
    SELECT 'applications', staged.batch_id, staged.fits AND NOT staged.is_stored
        AND count(*) OVER (PARTITION BY staged.batch_id, student_id, application_term) = 1
        AND (student_id IN (SELECT student_id FROM students) OR EXISTS (
            FROM added WHERE added.batch_id = a.staged.batch_id AND added.student_id = a.student_id
        ))
    FROM staged_applications a
    UNION ALL
    SELECT 'registry_records', batch_id,
        fits AND count(*) OVER (PARTITION BY batch_id, registry_id) = 1
        AND (student_id IS NULL OR student_id IN (SELECT student_id FROM students))
    FROM unstored_records
), uploads(target_table, batch_id) AS (
    SELECT unnest(['students', 'applications']), batch_id FROM applicant_staging
    UNION
    SELECT 'registry_records', batch_id FROM registry_staging
)
SELECT target_table, batch_id, count(good) AS offered_rows, count(*) FILTER (NOT good) AS bad_rows,
    if(bad_rows = 0, 'accepted', 'rejected') AS outcome
FROM uploads LEFT JOIN judged USING (target_table, batch_id)
GROUP BY target_table, batch_id
