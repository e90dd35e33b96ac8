-- uses: link_students, registry_status_history
SELECT student_id, application_term, application_submitted_date, l.registry_id,
    current_status AS status_at_submission, valid_from AS status_since
FROM applications
LEFT JOIN link_students l USING (student_id)
LEFT JOIN registry_status_history h ON h.registry_id = l.registry_id
    AND valid_from <= application_submitted_date
    AND (valid_to IS NULL OR valid_to > application_submitted_date)
