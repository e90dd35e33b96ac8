-- uses: link_students, latest_registry
WITH latest AS (
    SELECT DISTINCT ON (student_id) *, count(*) OVER (PARTITION BY student_id) AS applied,
        count(*) FILTER (decision_status = 'Admitted') OVER (PARTITION BY student_id) AS admitted
    FROM applications
    ORDER BY application_submitted_date DESC NULLS LAST, application_term
)
SELECT student_id, coalesce(applied, 0) AS application_count,
    coalesce(admitted, 0) AS admitted_count, application_term AS latest_term,
    decision_status AS latest_decision, all_transcripts_received AS transcripts_received,
    registry_id, match_score, class_of_admission, current_status, program_end_date
FROM students
LEFT JOIN latest USING (student_id)
LEFT JOIN link_students USING (student_id)
LEFT JOIN latest_registry USING (registry_id)
