-- uses: scored_pairs
WITH RECURSIVE perfect AS (
    FROM scored_pairs WHERE match_score = 100
), reached(student_id, other_id) AS (
    SELECT student_id, student_id FROM perfect
    UNION
    SELECT reached.student_id, b.student_id
    FROM reached JOIN perfect a ON a.student_id = other_id JOIN perfect b USING (registry_id)
), grouped AS (
    SELECT student_id, min(other_id) AS group_id FROM reached GROUP BY ALL
), members(side, person_id, group_id) AS (
    SELECT 'student', student_id, group_id FROM grouped
    UNION
    SELECT 'registry', registry_id, group_id FROM grouped JOIN perfect USING (student_id)
)
SELECT *, count(*) FILTER (side = 'student') OVER (PARTITION BY group_id) AS student_count,
    count(*) FILTER (side = 'registry') OVER (PARTITION BY group_id) AS record_count
FROM members
QUALIFY student_count + record_count > 2
