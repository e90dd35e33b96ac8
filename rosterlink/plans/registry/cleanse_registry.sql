-- uses: measured_registry_rows
SELECT source_row, registry_id,
    trim(surname_primary_name, ' ') AS last_name, trim(given_name, ' ') AS first_name,
    class_of_admission, start_day AS program_start_date, end_day AS program_end_date,
    status AS current_status, change_day AS last_status_change
FROM measured_registry_rows
WHERE id_length <= 11 AND NOT (bad_start OR bad_end OR bad_change)
    AND greatest(last_length, first_length, 0) <= 100
    AND greatest(class_length, status_length, 0) <= 50
