-- uses: name_tokens, scored_pairs, link_students
WITH swapped AS (
    SELECT s.student_id, r.registry_id
    FROM name_tokens s JOIN name_tokens r
        ON list_has_all(r.firsts, s.lasts) AND list_has_all(r.lasts, s.firsts)
    WHERE s.student_id IS NOT NULL AND r.registry_id IS NOT NULL
        AND list_unique(s.lasts) = len(s.lasts) AND list_unique(s.firsts) = len(s.firsts)
    EXCEPT
    SELECT student_id, registry_id FROM scored_pairs WHERE match_score = 100
)
SELECT swapped.*, l.registry_id AS linked_registry_id, l.match_score AS linked_score
FROM swapped LEFT JOIN link_students l USING (student_id)
