-- uses: link_students, latest_registry
SELECT registry_id, last_name, first_name, 'Not assigned' AS match_status,
    row_number() OVER (
        ORDER BY lower(last_name) NULLS FIRST, lower(first_name) NULLS FIRST, registry_id
    ) AS report_line
FROM latest_registry ANTI JOIN link_students USING (registry_id)
