-- Like name_tokens, with the students as they are after the load.
-- uses: load_students, latest_registry
SELECT student_id, NULL AS registry_id,
    string_split(lower(last_name), ' ') AS lasts, string_split(lower(first_name), ' ') AS firsts
FROM load_students
UNION ALL
SELECT NULL, registry_id, string_split(lower(last_name), ' '), string_split(lower(first_name), ' ')
FROM latest_registry
