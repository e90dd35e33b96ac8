-- uses: latest_registry
WITH names(side, person_id, name_field, name) AS (
    SELECT 'student', student_id, 'last', last_name FROM students
    UNION ALL SELECT 'student', student_id, 'first', first_name FROM students
    UNION ALL SELECT 'registry', registry_id, 'last', last_name FROM latest_registry
    UNION ALL SELECT 'registry', registry_id, 'first', first_name FROM latest_registry
)
SELECT side, person_id, name_field, token, count(*)::INT AS occurrences,
    len(string_split(name, ' '))::INT AS name_tokens
FROM (SELECT *, unnest(string_split(lower(name), ' ')) AS token FROM names)
GROUP BY ALL
