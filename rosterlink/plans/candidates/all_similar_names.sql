-- Every pair that approx_similar_names seeks.
-- uses: latest_registry
WITH words AS (
    SELECT student_id, registry_id,
        unnest(regexp_extract_all(lower(concat_ws(' ', last_name, first_name)), '[^ -]+')) AS word
    FROM (FROM students UNION ALL BY NAME FROM latest_registry)
), trigrams AS (
    SELECT DISTINCT student_id, registry_id,
        unnest([(' ' || word || ' ')[i:i + 2] FOR i IN generate_series(1, length(word))]) AS trigram
    FROM words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY student_id, registry_id) AS size FROM trigrams
)
SELECT s.student_id, r.registry_id, count(*) / (min(s.size) + min(r.size) - count(*)) AS similarity
FROM sized s JOIN sized r USING (trigram)
WHERE s.student_id IS NOT NULL AND r.registry_id IS NOT NULL
GROUP BY ALL HAVING similarity >= 0.7
