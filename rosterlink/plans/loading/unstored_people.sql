-- The staged rows of people who are not stored, under the names of the students table.
-- uses: measured_applicant_rows
SELECT batch_id, source_row, school_id AS student_id, first_name, last_name,
    email_email_address AS email_address, phone_cell_country_code, phone_cell_number,
    person_fits AS fits
FROM measured_applicant_rows
WHERE school_id IS NOT NULL AND school_id NOT IN (SELECT student_id FROM students)
