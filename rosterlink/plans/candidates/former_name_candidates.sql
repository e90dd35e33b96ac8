-- uses: cleanse_registry, name_tokens, scored_pairs
WITH matching AS (
    SELECT s.student_id, v.registry_id, count(*) AS matching_versions,
        max(last_status_change) AS last_matching_change
    FROM name_tokens s JOIN cleanse_registry v
        ON list_has_all(string_split(lower(v.last_name), ' '), s.lasts)
        AND list_has_all(string_split(lower(v.first_name), ' '), s.firsts)
    WHERE s.student_id IS NOT NULL AND v.registry_id <> 'V0000000000'
        AND list_unique(s.lasts) = len(s.lasts) AND list_unique(s.firsts) = len(s.firsts)
    GROUP BY ALL
)
SELECT matching.*, match_score AS latest_score
FROM matching LEFT JOIN scored_pairs USING (student_id, registry_id)
WHERE match_score IS DISTINCT FROM 100
