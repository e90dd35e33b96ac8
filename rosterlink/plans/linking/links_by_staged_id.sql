-- uses: scored_pairs, flag_latest_versions
SELECT DISTINCT ON (student_id) student_id, registry_id, match_score
FROM scored_pairs JOIN registry_staging USING (student_id, registry_id)
WHERE source_row IN (SELECT source_row FROM flag_latest_versions WHERE is_latest)
ORDER BY match_score DESC, registry_id
