-- uses: unstored_people
SELECT * FROM students
UNION ALL
SELECT * EXCLUDE (fits)
FROM (SELECT DISTINCT * EXCLUDE (batch_id, source_row) FROM unstored_people)
QUALIFY fits AND count(*) OVER (PARTITION BY student_id) = 1
