-- uses: unstored_records, load_students
SELECT * FROM registry_records
UNION ALL
SELECT * EXCLUDE (batch_id, fits) FROM unstored_records
QUALIFY fits AND count(*) OVER (PARTITION BY registry_id) = 1
    AND (student_id IS NULL OR student_id IN (SELECT student_id FROM load_students))
