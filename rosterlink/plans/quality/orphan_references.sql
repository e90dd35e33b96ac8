-- uses: load_students
WITH referred(source_table, student_id) AS (
    SELECT 'applicant_staging', school_id FROM applicant_staging
    UNION ALL SELECT 'registry_staging', student_id FROM registry_staging
    UNION ALL SELECT 'applications', student_id FROM applications
    UNION ALL SELECT 'registry_records', student_id FROM registry_records
)
SELECT source_table, student_id, count(*) AS row_count,
    student_id IN (SELECT student_id FROM load_students) AS fixed_by_load
FROM referred ANTI JOIN students USING (student_id)
WHERE student_id IS NOT NULL
GROUP BY source_table, student_id
