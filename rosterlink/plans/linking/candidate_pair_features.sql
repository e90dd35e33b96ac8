-- uses: name_tokens
SELECT s.student_id, r.registry_id,
    coalesce(len(list_intersect(s.lasts, r.lasts)), 0)::INT AS last_shared,
    coalesce(len(list_intersect(s.firsts, r.firsts)), 0)::INT AS first_shared,
    last_shared::DOUBLE / len(s.lasts) AS last_ratio,
    first_shared::DOUBLE / len(s.firsts) AS first_ratio,
    (coalesce(len(s.lasts), 0) + coalesce(len(s.firsts), 0))::INT AS total_tokens
FROM name_tokens s JOIN name_tokens r
    ON list_has_any(s.lasts, r.lasts) OR list_has_any(s.firsts, r.firsts)
WHERE s.student_id IS NOT NULL AND r.registry_id IS NOT NULL
