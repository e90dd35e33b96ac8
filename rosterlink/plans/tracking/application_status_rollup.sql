SELECT CASE grouping(application_term, application_major)
        WHEN 0 THEN 'major' WHEN 1 THEN 'term' ELSE 'all' END AS group_level,
    application_term, application_major, count(*) AS application_count,
    count(DISTINCT student_id) AS applicant_count,
    count(*) FILTER (decision_status = 'Admitted') AS admitted_count,
    count(*) FILTER (decision_status = 'Denied') AS denied_count,
    count(*) FILTER (all_transcripts_received) AS complete_count,
    admitted_count / nullif(admitted_count + denied_count, 0) AS admit_rate,
    avg(cumulative_gpa) FILTER (cumulative_gpa > 0 AND cumulative_gpa <= 4) AS mean_gpa
FROM applications
GROUP BY ROLLUP (application_term, application_major)
