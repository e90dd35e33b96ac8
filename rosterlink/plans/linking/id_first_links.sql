-- uses: pairs_without_staged_id_link as eligible_pairs, links_by_staged_id, link_students
SELECT *, 'staged_id' AS link_source FROM links_by_staged_id
UNION ALL
SELECT student_id, registry_id, match_score, 'name' FROM link_students
