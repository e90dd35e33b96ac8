-- uses: best_candidate_per_student, link_students
SELECT s.student_id,
    CASE WHEN s.last_name IS NULL AND s.first_name IS NULL THEN 'no_name'
        WHEN p.registry_id IS NULL THEN 'no_candidate'
        WHEN w.match_score > p.match_score THEN 'lost_on_score' ELSE 'lost_on_tie' END AS reason,
    p.registry_id AS picked_registry_id, p.match_score AS picked_score,
    w.student_id AS winner_student_id, w.match_score AS winner_score
FROM students s
LEFT JOIN best_candidate_per_student p ON p.student_id = s.student_id
LEFT JOIN link_students w ON w.registry_id = p.registry_id
WHERE s.student_id NOT IN (SELECT student_id FROM link_students)
