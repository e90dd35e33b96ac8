-- uses: normalized_name_tokens as name_tokens, link_students
SELECT * FROM link_students
