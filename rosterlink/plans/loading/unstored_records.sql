-- The staged registry rows whose id is not stored, typed like the registry table.
-- uses: measured_registry_rows
SELECT batch_id, registry_id, student_id, class_of_admission, start_day AS program_start_date,
    end_day AS program_end_date, current_status, change_day AS last_status_change,
    (id_length <= 11 AND coalesce(student_length, 0) <= 9
        AND greatest(class_length, current_status_length, 0) <= 50
        AND NOT (bad_start OR bad_end OR bad_change)) IS TRUE AS fits
FROM measured_registry_rows ANTI JOIN registry_records USING (registry_id)
