-- uses: latest_registry, scored_pairs, link_students, write_links
SELECT 'loaded' AS stage, count(*) AS row_count FROM latest_registry
UNION ALL SELECT 'potential', count(*) FROM scored_pairs
UNION ALL SELECT 'resolved', count(*) FROM link_students
UNION ALL SELECT 'imported', count(*) FROM write_links
