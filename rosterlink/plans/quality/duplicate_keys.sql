-- uses: unstored_people, unstored_records
WITH keys(check_name, key_id, key_term, offered) AS (
    SELECT 'student_key', student_id, '', true
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, source_row) FROM unstored_people)
    UNION ALL SELECT 'application_key', school_id, application_term, true FROM applicant_staging
    UNION ALL SELECT 'application_key', student_id, application_term, false FROM applications
    UNION ALL SELECT 'registry_key', registry_id, '', true FROM unstored_records
    UNION ALL SELECT 'linked_student', student_id, '', false FROM registry_records
)
SELECT check_name, key_id, key_term,
    count(*) FILTER (offered) AS offered_rows, count(*) FILTER (NOT offered) AS stored_rows
FROM keys WHERE key_id IS NOT NULL AND key_term IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
