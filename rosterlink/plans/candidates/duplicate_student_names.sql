-- uses: student_words
WITH named AS (
    FROM student_words WHERE len(last_words) > 0 AND len(first_words) > 0
)
SELECT least(a.student_id, b.student_id) AS student_id,
    greatest(a.student_id, b.student_id) AS other_student_id, count(*) = 2 AS same_tokens,
    (a.email = b.email) IS TRUE AS same_email, (a.phone = b.phone) IS TRUE AS same_phone
FROM named a JOIN named b ON a.student_id <> b.student_id
    AND list_has_all(a.last_words, b.last_words) AND list_has_all(a.first_words, b.first_words)
GROUP BY ALL
