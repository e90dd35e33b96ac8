-- The newest verdict on each pair whose student and record exist.
-- uses: latest_registry
SELECT DISTINCT ON (student_id, registry_id) student_id, registry_id, is_match
FROM match_reviews
SEMI JOIN students USING (student_id)
SEMI JOIN latest_registry USING (registry_id)
WHERE is_match IS NOT NULL
ORDER BY reviewed_at DESC, review_id DESC
