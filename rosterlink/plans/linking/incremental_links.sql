-- uses: pairs_without_link_on_file as eligible_pairs, link_students
SELECT * FROM link_students
