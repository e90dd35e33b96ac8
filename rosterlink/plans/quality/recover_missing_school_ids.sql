-- uses: student_words
WITH unidentified AS (
    SELECT DISTINCT source_row, nullif(lower(trim(email_email_address, ' ')), '') AS email,
        regexp_extract_all(lower(last_name), '[^ ]+') AS last_words,
        regexp_extract_all(lower(first_name), '[^ ]+') AS first_words
    FROM applicant_staging WHERE school_id IS NULL
)
SELECT source_row, count(student_id) AS name_candidates,
    count(*) FILTER (s.email = u.email) AS email_candidates,
    CASE WHEN email_candidates = 1 THEN min(student_id) FILTER (s.email = u.email)
        WHEN name_candidates = 1 THEN min(student_id) END AS proposed_student_id
FROM unidentified u
LEFT JOIN student_words s ON len(u.last_words) > 0 AND len(u.first_words) > 0
    AND list_has_all(s.last_words, u.last_words) AND list_has_all(s.first_words, u.first_words)
GROUP BY source_row
