-- uses: staged_applications
WITH newest AS (
    SELECT * EXCLUDE (staged) FROM staged_applications
    WHERE staged.fits AND staged.person_fits
    QUALIFY row_number() OVER (
        PARTITION BY student_id, application_term
        ORDER BY staged.exported_at DESC, staged.source_row DESC
    ) = 1
), merged AS (
    SELECT * FROM newest
    UNION ALL
    SELECT * FROM applications ANTI JOIN newest USING (student_id, application_term)
)
SELECT m.*, CASE WHEN a.student_id IS NULL THEN 'inserted'
    WHEN m IS DISTINCT FROM a THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM merged m
LEFT JOIN applications a ON a.student_id = m.student_id AND a.application_term = m.application_term
