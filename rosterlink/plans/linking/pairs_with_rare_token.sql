-- uses: scored_pairs, name_token_index
WITH rare AS (
    SELECT * FROM name_token_index WHERE side = 'registry'
    QUALIFY count(*) OVER (PARTITION BY name_field, token) <= 10
), sharing AS (
    SELECT s.person_id AS student_id, rare.person_id AS registry_id
    FROM name_token_index s JOIN rare USING (name_field, token) WHERE s.side = 'student'
)
SELECT * FROM scored_pairs SEMI JOIN sharing USING (student_id, registry_id)
