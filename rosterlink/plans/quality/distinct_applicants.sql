SELECT *, count(*) OVER (PARTITION BY student_id) AS variant_count
FROM (
    SELECT school_id AS student_id, first_name, last_name, email_email_address AS email_address,
        phone_cell_country_code, phone_cell_number, count(*) AS staged_rows
    FROM applicant_staging WHERE school_id IS NOT NULL GROUP BY ALL
)
