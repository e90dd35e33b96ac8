WITH concerned AS (
    SELECT student_id,
        ARRAY(SELECT registry_id FROM registry_records r WHERE r.student_id = s.student_id) AS owned
    FROM students s
    WHERE NOT EXISTS (FROM applicant_staging WHERE school_id = s.student_id)
        AND NOT EXISTS (
            FROM registry_records r WHERE r.student_id = s.student_id AND current_status = 'Active'
        )
), expired AS (
    SELECT * FROM (
        SELECT *, greatest(
            (SELECT max(application_submitted_date) FROM applications a
             WHERE a.student_id = c.student_id),
            (SELECT max(greatest(program_end_date, last_status_change)) FROM registry_records r
             WHERE r.student_id = c.student_id),
            (SELECT max(exported_at::DATE) FROM registry_staging v
             WHERE v.student_id = c.student_id OR list_contains(owned, v.registry_id))
        ) AS last_activity
        FROM concerned c
    )
    WHERE last_activity < DATE '2022-01-01'
), remaining_versions AS (
    FROM registry_staging
    ANTI JOIN (SELECT unnest(owned) AS registry_id FROM expired) USING (registry_id)
)
SELECT student_id, last_activity,
    (SELECT count(*) FROM applications a WHERE a.student_id = e.student_id) AS deleted_applications,
    len(owned) AS deleted_records,
    (SELECT count(*) FROM registry_staging WHERE list_contains(owned, registry_id))
        AS deleted_versions,
    (SELECT count(*) FROM match_reviews m
     WHERE m.student_id = e.student_id OR list_contains(owned, registry_id)) AS deleted_reviews,
    (SELECT count(*) FROM remaining_versions v WHERE v.student_id = e.student_id)
        AS cleared_references
FROM expired e
