-- uses: unstored_people
SELECT *, NULL::BIGINT AS source_row FROM students
UNION ALL BY NAME
(SELECT DISTINCT ON (student_id) * EXCLUDE (batch_id, fits)
FROM unstored_people WHERE fits ORDER BY source_row)
