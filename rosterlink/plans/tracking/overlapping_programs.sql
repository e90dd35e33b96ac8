WITH programs AS (FROM registry_records WHERE program_start_date <= program_end_date)
SELECT student_id, a.registry_id, b.registry_id AS other_registry_id,
    greatest(a.program_start_date, b.program_start_date) AS overlap_start,
    least(a.program_end_date, b.program_end_date) AS overlap_end,
    (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM programs a JOIN programs b USING (student_id)
WHERE a.registry_id < b.registry_id AND overlap_days > 0
