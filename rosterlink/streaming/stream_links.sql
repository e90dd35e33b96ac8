-- uses: link_students
SELECT * FROM link_students
