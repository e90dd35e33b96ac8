-- The two sides of name matching, with the tokens of each name.
-- uses: latest_registry
SELECT student_id, NULL AS registry_id,
    string_split(lower(last_name), ' ') AS lasts, string_split(lower(first_name), ' ') AS firsts
FROM students
UNION ALL
SELECT NULL, registry_id, string_split(lower(last_name), ' '), string_split(lower(first_name), ' ')
FROM latest_registry
