-- uses: best_candidate_per_student
SELECT DISTINCT ON (registry_id) * FROM best_candidate_per_student
ORDER BY match_score DESC, student_id
