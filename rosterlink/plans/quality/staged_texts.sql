-- Every text value of both staging tables, one per row.
SELECT 'applicant_staging' AS source_table, source_row, column_name, text
FROM applicant_staging UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    school_id, first_name, last_name, email_email_address, application_term, application_major,
    decision_status_guid, citizenship_status, country_of_citizenship
))
UNION ALL
SELECT 'registry_staging', source_row, column_name, text
FROM registry_staging UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    registry_id, student_id, surname_primary_name, given_name, class_of_admission,
    program_start_date, program_end_date, status, current_status, last_status_change
))
