-- uses: link_students
WITH compared AS (
    SELECT registry_id, f.student_id AS stored_student_id, l.student_id AS linked_student_id,
        match_score
    FROM (FROM registry_records WHERE student_id IS NOT NULL) f
    FULL JOIN link_students l USING (registry_id)
)
SELECT *,
    CASE WHEN stored_student_id = linked_student_id THEN 'same'
        WHEN stored_student_id <> linked_student_id THEN 'different'
        WHEN stored_student_id IS NULL THEN 'new' ELSE 'not_found' END AS change_kind,
    (SELECT count(*) FROM registry_records o
        WHERE o.student_id = c.linked_student_id AND o.registry_id <> c.registry_id
    ) AS other_stored_records
FROM compared c
