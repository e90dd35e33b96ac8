-- uses: student_words
WITH RECURSIVE neighbours AS (
    SELECT a.student_id, b.student_id AS other_id
    FROM student_words a JOIN student_words b ON a.email = b.email OR a.phone = b.phone
    WHERE list_has_any(a.first_words, b.first_words)
), reached(student_id, other_id) AS (
    SELECT student_id, student_id FROM students
    UNION
    SELECT r.student_id, n.other_id FROM reached r JOIN neighbours n ON n.student_id = r.other_id
)
SELECT student_id, min(other_id) AS cluster_id,
    count(*) OVER (PARTITION BY min(other_id)) AS cluster_size
FROM reached GROUP BY student_id
