-- uses: staged_applications, load_students
SELECT * FROM applications
UNION ALL
SELECT * EXCLUDE (staged) FROM staged_applications
QUALIFY staged.fits AND NOT staged.is_stored
    AND count(*) OVER (PARTITION BY student_id, application_term) = 1
    AND student_id IN (SELECT student_id FROM load_students)
