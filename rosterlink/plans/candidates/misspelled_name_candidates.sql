-- DuckDB measures edit distance in bytes, so each pair is first recoded to one byte per character.
-- uses: latest_registry
WITH people AS (
    SELECT student_id, registry_id,
        string_split(lower(trim(last_name, ' ')) || ' ' || lower(trim(first_name, ' ')), '') AS name
    FROM (FROM students UNION ALL BY NAME FROM latest_registry)
    WHERE trim(last_name, ' ') <> '' AND trim(first_name, ' ') <> ''
), compared AS (
    SELECT s.student_id, r.registry_id, levenshtein(
        array_to_string([chr(1 + list_position(list_distinct(s.name), c)) FOR c IN s.name], ''),
        array_to_string(
            [chr(1 + coalesce(list_position(list_distinct(s.name), c), 0)) FOR c IN r.name], ''
        )
    )::INT AS edit_distance
    FROM people s JOIN people r ON abs(len(s.name) - len(r.name)) <= 2
        AND len(list_intersect(s.name, r.name)) >= list_unique(s.name) - 2
    WHERE s.student_id IS NOT NULL AND r.registry_id IS NOT NULL
)
SELECT * FROM compared WHERE edit_distance IN (1, 2)
