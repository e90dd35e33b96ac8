-- uses: match_types, scored_pairs, best_candidate_per_student, link_students
SELECT *,
    (SELECT count(*) FROM scored_pairs WHERE match_score = t.match_score) AS candidate_count,
    (SELECT count(*) FROM best_candidate_per_student WHERE match_score = t.match_score)
        AS pick_count,
    (SELECT count(*) FROM link_students WHERE match_score = t.match_score) AS link_count,
    (SELECT avg((match_score = t.match_score)::INT) FROM link_students) AS link_share
FROM match_types t
