-- uses: link_students, latest_registry
SELECT registry_id, student_id, r.* EXCLUDE (registry_id, last_name, first_name)
FROM link_students JOIN latest_registry r USING (registry_id)
