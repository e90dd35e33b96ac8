-- uses: candidate_pair_features, match_types
SELECT student_id, registry_id, match_score, match_type
FROM (
    SELECT *, last_ratio * 0.6::DOUBLE + first_ratio * 0.4::DOUBLE AS weighted,
        CASE
            WHEN last_ratio = 1 AND first_ratio = 1 THEN 100
            WHEN last_ratio = 1 THEN 90
            WHEN first_ratio = 1 THEN 85
            WHEN weighted >= 0.9::DOUBLE THEN 80
            WHEN weighted >= 0.7::DOUBLE THEN 70
            WHEN weighted >= 0.5::DOUBLE THEN 60
            ELSE 50
        END AS match_score
    FROM candidate_pair_features
) JOIN match_types USING (match_score)
