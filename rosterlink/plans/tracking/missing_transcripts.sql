SELECT student_id, application_term, decision_status, email_address,
    (DATE '2024-01-01' - application_submitted_date)::INT AS days_waiting,
    row_number() OVER (
        PARTITION BY application_term ORDER BY days_waiting DESC NULLS LAST, student_id
    ) AS queue_position,
    student_id IN (SELECT student_id FROM applications WHERE all_transcripts_received)
        AS received_elsewhere
FROM applications LEFT JOIN students USING (student_id)
WHERE all_transcripts_received IS NOT TRUE
    AND coalesce(decision_status, '') NOT IN ('Denied', 'Withdrawn')
