-- All staged rows, under the names of the applications table.
-- uses: measured_applicant_rows
SELECT school_id AS student_id, application_submitted_date, application_term, application_major,
    decision_status_guid AS decision_status, cumulative_gpa, last_60_hours_gpa, graduate_gpa,
    all_transcripts_received, citizenship_status, country_of_citizenship,
    struct_pack(batch_id, source_row, exported_at, person_fits, fits := application_fits,
        is_stored := EXISTS (
            FROM applications a
            WHERE a.student_id = m.school_id AND a.application_term = m.application_term
        )
    ) AS staged
FROM measured_applicant_rows m
