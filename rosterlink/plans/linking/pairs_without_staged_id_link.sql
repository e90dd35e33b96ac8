-- uses: scored_pairs, links_by_staged_id
SELECT * FROM scored_pairs
WHERE student_id NOT IN (SELECT student_id FROM links_by_staged_id)
    AND registry_id NOT IN (SELECT registry_id FROM links_by_staged_id)
