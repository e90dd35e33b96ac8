-- Each student's name as words, and their contacts in comparable form.
SELECT student_id,
    regexp_extract_all(lower(coalesce(last_name, '')), '[^ ]+') AS last_words,
    regexp_extract_all(lower(coalesce(first_name, '')), '[^ ]+') AS first_words,
    nullif(lower(trim(email_address, ' ')), '') AS email,
    phone_cell_country_code || '-' || phone_cell_number AS phone
FROM students
