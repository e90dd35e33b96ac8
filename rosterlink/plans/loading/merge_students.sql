-- uses: measured_applicant_rows
WITH known AS (
    SELECT school_id AS student_id,
        arg_max(first_name, (exported_at, source_row)) AS first_name,
        arg_max(last_name, (exported_at, source_row)) AS last_name,
        arg_max(email_email_address, (exported_at, source_row)) AS email_address,
        last(phone_cell_country_code ORDER BY exported_at, source_row)
            FILTER (phone_cell_number IS NOT NULL) AS country_code,
        arg_max(phone_cell_number, (exported_at, source_row)) AS phone
    FROM measured_applicant_rows WHERE person_fits GROUP BY school_id
), merged AS (
    SELECT student_id, coalesce(k.first_name, s.first_name) AS first_name,
        coalesce(k.last_name, s.last_name) AS last_name,
        coalesce(k.email_address, s.email_address) AS email_address,
        if(phone IS NULL, phone_cell_country_code, country_code) AS phone_cell_country_code,
        coalesce(phone, phone_cell_number) AS phone_cell_number
    FROM students s FULL JOIN known k USING (student_id)
)
SELECT m.*, CASE WHEN s.student_id IS NULL THEN 'inserted'
    WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM merged m LEFT JOIN students s ON s.student_id = m.student_id
