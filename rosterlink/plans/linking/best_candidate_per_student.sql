-- uses: eligible_pairs
SELECT DISTINCT ON (student_id) * FROM eligible_pairs ORDER BY match_score DESC, registry_id
