-- uses: scored_pairs, best_candidate_per_student, link_students
WITH records AS (
    SELECT student_id, match_score, list(registry_id ORDER BY registry_id) AS ids
    FROM scored_pairs GROUP BY ALL
), rivals AS (
    SELECT registry_id, match_score, list(student_id ORDER BY student_id) AS ids
    FROM best_candidate_per_student GROUP BY ALL
)
SELECT student_id, registry_id, match_score,
    len(records.ids) AS tied_records, len(rivals.ids) AS tied_students,
    records.ids[2] AS runner_up_registry_id, rivals.ids[2] AS runner_up_student_id
FROM link_students
JOIN records USING (student_id, match_score)
JOIN rivals USING (registry_id, match_score)
WHERE tied_records > 1 OR tied_students > 1
