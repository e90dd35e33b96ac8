-- uses: link_students, latest_registry
SELECT student_id, s.last_name AS student_last_name, s.first_name AS student_first_name,
    registry_id, r.last_name AS registry_last_name, r.first_name AS registry_first_name,
    match_score, match_type, 'Confirmed' AS match_status,
    row_number() OVER (ORDER BY match_score DESC,
        lower(s.last_name) NULLS FIRST, lower(s.first_name) NULLS FIRST, student_id
    ) AS report_line
FROM link_students JOIN students s USING (student_id) JOIN latest_registry r USING (registry_id)
