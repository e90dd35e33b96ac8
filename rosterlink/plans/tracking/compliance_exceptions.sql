SELECT 'admitted_without_record' AS exception_kind, student_id AS subject_id, student_id,
    min(application_submitted_date) AS since_date
FROM applications ANTI JOIN registry_records USING (student_id)
WHERE decision_status = 'Admitted' AND citizenship_status = 'International'
GROUP BY student_id
UNION ALL
SELECT 'active_without_admission', registry_id, student_id, last_status_change
FROM registry_records
WHERE current_status = 'Active' AND student_id IS NOT NULL
    AND student_id NOT IN (SELECT student_id FROM applications WHERE decision_status = 'Admitted')
UNION ALL
SELECT 'active_past_end', registry_id, student_id, program_end_date
FROM registry_records WHERE current_status = 'Active' AND program_end_date < DATE '2024-01-01'
