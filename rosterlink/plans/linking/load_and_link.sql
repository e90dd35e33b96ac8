-- uses: loaded_name_tokens as name_tokens, load_applications, load_registry, write_links
SELECT r.*, l.match_score,
    (SELECT count(*) FROM load_applications a WHERE a.student_id = r.student_id)
        AS application_count
FROM (
    SELECT * FROM write_links
    UNION ALL
    SELECT * FROM load_registry ANTI JOIN write_links USING (registry_id)
) r LEFT JOIN link_students l ON l.registry_id = r.registry_id
