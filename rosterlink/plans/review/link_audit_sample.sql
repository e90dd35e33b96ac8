-- uses: link_students
SELECT student_id, registry_id, match_score,
    row_number() OVER (
        PARTITION BY match_score
        ORDER BY sha256('audit|' || student_id || '|' || registry_id), student_id
    )::INT AS sample_rank,
    count(*) OVER (PARTITION BY match_score) AS tier_links,
    tier_links / least(tier_links, 50) AS sample_weight
FROM link_students
QUALIFY sample_rank <= 50
