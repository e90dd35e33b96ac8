-- uses: link_students
SELECT student_id, last_name, first_name, 'No match found' AS match_status,
    row_number() OVER (
        ORDER BY lower(last_name) NULLS FIRST, lower(first_name) NULLS FIRST, student_id
    ) AS report_line
FROM students ANTI JOIN link_students USING (student_id)
