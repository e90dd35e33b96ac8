SELECT exported_at::DATE AS export_day, application_term, count(*) AS row_count,
    count(*) FILTER (decision_status_guid = 'Admitted') AS admitted_count,
    count(*) FILTER (all_transcripts_received IS NOT TRUE) AS missing_transcript_count,
    count(*) FILTER (school_id IS NULL) AS missing_id_count
FROM (SELECT DISTINCT ON (source_row) * FROM applicant_staging)
WHERE application_term IS NOT NULL
GROUP BY ALL
