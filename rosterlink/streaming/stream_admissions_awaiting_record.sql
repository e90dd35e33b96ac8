SELECT a.source_row, a.school_id AS student_id, a.application_term,
    count(r.source_row) AS answer_count,
    first(r.registry_id ORDER BY r.exported_at, r.source_row) AS registry_id
FROM (SELECT DISTINCT ON (source_row) * FROM applicant_staging) a
LEFT JOIN registry_staging r ON r.student_id = a.school_id AND r.registry_id <> 'V0000000000'
    AND r.exported_at BETWEEN a.exported_at - INTERVAL 90 DAY AND a.exported_at + INTERVAL 90 DAY
WHERE a.school_id IS NOT NULL
    AND a.decision_status_guid = 'Admitted' AND a.citizenship_status = 'International'
GROUP BY ALL
