-- uses: scored_pairs
SELECT * FROM scored_pairs
WHERE student_id NOT IN (SELECT student_id FROM registry_records WHERE student_id IS NOT NULL)
    AND registry_id NOT IN (SELECT registry_id FROM registry_records WHERE student_id IS NOT NULL)
