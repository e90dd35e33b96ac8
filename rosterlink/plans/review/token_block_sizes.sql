-- uses: name_token_index
SELECT *, pair_count / sum(pair_count) OVER () AS pair_share,
    rank() OVER (ORDER BY pair_count DESC) AS cost_rank
FROM (
    SELECT name_field, token, count(*) FILTER (side = 'student') AS student_count,
        count(*) FILTER (side = 'registry') AS record_count,
        student_count * record_count AS pair_count
    FROM name_token_index GROUP BY name_field, token
) WHERE pair_count > 0
