-- Like name_tokens, without accents, punctuation and repeats. DuckDB has no compatibility
-- decomposition, so this holds only for names without ligatures and similar forms.
-- uses: latest_registry
WITH people AS (
    SELECT student_id, NULL AS registry_id, [last_name, first_name] AS names FROM students
    UNION ALL
    SELECT NULL, registry_id, [last_name, first_name] FROM latest_registry
), tokenized AS (
    SELECT *, [
        list_distinct(regexp_extract_all(
            translate(lower(strip_accents(name)), '''’', ''), '[\pL\pN]+'
        ))
        FOR name IN names
    ] AS tokens
    FROM people
)
SELECT student_id, registry_id, nullif(tokens[1], []) AS lasts, nullif(tokens[2], []) AS firsts
FROM tokenized
