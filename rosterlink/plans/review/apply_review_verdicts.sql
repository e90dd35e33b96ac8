-- uses: latest_registry
WITH records AS (
    SELECT *, true AS stored FROM registry_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (last_name, first_name), false AS stored
    FROM latest_registry ANTI JOIN registry_records USING (registry_id)
), labels AS (
    SELECT DISTINCT ON (student_id, registry_id) student_id, registry_id, is_match
    FROM match_reviews SEMI JOIN students USING (student_id)
    WHERE is_match IS NOT NULL
    ORDER BY reviewed_at DESC, review_id DESC
), judged AS (
    SELECT r.*,
        ARRAY(SELECT l.student_id FROM labels l
              WHERE l.registry_id = r.registry_id AND is_match) AS confirmed,
        ARRAY(SELECT l.student_id FROM labels l
              WHERE l.registry_id = r.registry_id AND NOT is_match) AS rejected
    FROM records r
), linked AS (
    SELECT *, CASE
        WHEN len(confirmed) = 1 THEN confirmed[1]
        WHEN NOT list_contains(rejected, student_id) THEN student_id
    END AS link
    FROM judged
    WHERE stored OR len(confirmed) = 1
)
SELECT registry_id, link AS student_id, class_of_admission, program_start_date, program_end_date,
    current_status, last_status_change, linked.student_id AS previous_student_id,
    list_contains(confirmed, link) IS TRUE AS is_confirmed, len(confirmed) > 1 AS is_disputed,
    CASE
        WHEN NOT stored THEN 'inserted'
        WHEN link IS DISTINCT FROM linked.student_id THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM linked
