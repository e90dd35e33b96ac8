-- uses: name_token_index, latest_registry
WITH weighted AS (
    SELECT *, ln(1 + ((SELECT count(*) FROM students) + (SELECT count(*) FROM latest_registry))
        / count(*) OVER (PARTITION BY name_field, token)) AS weight
    FROM name_token_index WHERE token <> ''
), terms AS (
    SELECT *, sum(weight) OVER (PARTITION BY side, person_id) AS total FROM weighted
)
SELECT s.person_id AS student_id, r.person_id AS registry_id, count(*)::INT AS shared_terms,
    sum(s.weight) / (min(s.total) + min(r.total) - sum(s.weight)) AS similarity
FROM terms s JOIN terms r USING (name_field, token)
WHERE s.side = 'student' AND r.side = 'registry'
GROUP BY ALL HAVING similarity >= 0.55
