-- uses: scored_pairs, link_students
SELECT p.student_id,
    row_number() OVER (PARTITION BY p.student_id ORDER BY p.match_score DESC, registry_id)::INT
        AS candidate_rank,
    registry_id, p.match_score, l.student_id AS linked_student_id
FROM scored_pairs p LEFT JOIN link_students l USING (registry_id)
WHERE p.student_id NOT IN (SELECT student_id FROM link_students WHERE match_score = 100)
QUALIFY candidate_rank <= 3
