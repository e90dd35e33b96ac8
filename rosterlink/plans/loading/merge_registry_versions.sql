-- uses: latest_registry
WITH taken AS (
    SELECT l.registry_id, r.student_id, l.* EXCLUDE (registry_id, last_name, first_name),
        if(r.registry_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM latest_registry l LEFT JOIN registry_records r ON r.registry_id = l.registry_id
    WHERE r.registry_id IS NULL OR
        [coalesce(l.last_status_change, '-infinity'), coalesce(l.program_start_date, '-infinity')]
        > [coalesce(r.last_status_change, '-infinity'), coalesce(r.program_start_date, '-infinity')]
)
SELECT * FROM taken
UNION ALL
SELECT *, 'unchanged' FROM registry_records ANTI JOIN taken USING (registry_id)
