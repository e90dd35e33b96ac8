-- uses: pairs_with_rare_token as eligible_pairs, link_students
SELECT * FROM link_students
