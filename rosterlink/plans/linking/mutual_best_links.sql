-- uses: scored_pairs, best_candidate_per_student
SELECT * FROM best_candidate_per_student
INTERSECT
(SELECT DISTINCT ON (registry_id) * FROM scored_pairs ORDER BY match_score DESC, student_id)
