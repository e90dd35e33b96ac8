-- uses: student_identity_clusters
WITH activity AS (
    SELECT student_id, count(*) AS applied, max(application_submitted_date) AS latest
    FROM applications GROUP BY ALL
), members AS (
    SELECT *, row_number() OVER (ORDER BY latest DESC NULLS LAST, student_id) AS place,
        phone_cell_country_code IS NOT NULL AND phone_cell_number IS NOT NULL AS has_phone
    FROM student_identity_clusters
    JOIN students USING (student_id)
    LEFT JOIN activity USING (student_id)
    WHERE cluster_size > 1
)
SELECT cluster_id, cluster_size, arg_min(student_id, place) AS surviving_student_id,
    arg_min(first_name, place) FILTER (trim(first_name, ' ') <> '') AS first_name,
    arg_min(last_name, place) FILTER (trim(last_name, ' ') <> '') AS last_name,
    arg_min(email_address, place) FILTER (trim(email_address, ' ') <> '') AS email_address,
    arg_min(phone_cell_country_code, place) FILTER (has_phone) AS phone_cell_country_code,
    arg_min(phone_cell_number, place) FILTER (has_phone) AS phone_cell_number,
    coalesce(sum(applied), 0)::BIGINT AS application_count
FROM members GROUP BY ALL
