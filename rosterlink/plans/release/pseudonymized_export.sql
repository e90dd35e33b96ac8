WITH judged AS (
    SELECT *, count(*) OVER (
        PARTITION BY application_term, application_major, country_of_citizenship
    ) < 5 AS is_masked
    FROM applications
)
SELECT sha256('release|student|' || student_id) AS student_key,
    date_trunc('month', application_submitted_date)::DATE AS application_submitted_date,
    application_term,
    if(is_masked, NULL, application_major) AS application_major,
    decision_status, cumulative_gpa, last_60_hours_gpa, graduate_gpa, all_transcripts_received,
    citizenship_status,
    if(is_masked, NULL, country_of_citizenship) AS country_of_citizenship,
    is_masked,
    (SELECT count(*) FROM registry_records r WHERE r.student_id = a.student_id) AS record_count,
    (SELECT min(sha256('release|registry|' || registry_id)) FROM registry_records r
        WHERE r.student_id = a.student_id) AS first_record_key
FROM judged a
