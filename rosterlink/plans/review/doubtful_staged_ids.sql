-- uses: scored_pairs, flag_latest_versions
WITH claims AS (
    SELECT registry_id, student_id FROM registry_staging
    WHERE student_id IS NOT NULL
        AND source_row IN (SELECT source_row FROM flag_latest_versions WHERE is_latest)
    EXCEPT
    SELECT registry_id, student_id FROM scored_pairs
), best AS (
    SELECT DISTINCT ON (registry_id) * FROM scored_pairs ORDER BY match_score DESC, student_id
)
SELECT registry_id, claims.student_id AS staged_student_id,
    if(claims.student_id IN (SELECT student_id FROM students), 'different_name', 'unknown_student')
        AS problem,
    best.student_id AS suggested_student_id, match_score AS suggested_score
FROM claims LEFT JOIN best USING (registry_id)
