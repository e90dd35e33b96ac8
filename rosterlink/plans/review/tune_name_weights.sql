-- Ratios have small denominators, so a margin of 1e-9 makes the comparison exact.
-- uses: candidate_pair_features, labelled_pairs
WITH pairs AS (
    SELECT is_match, coalesce(last_ratio, 0) AS l, coalesce(first_ratio, 0) AS f
    FROM labelled_pairs LEFT JOIN candidate_pair_features USING (student_id, registry_id)
), settings AS (
    SELECT w::INT AS last_weight, unnest(generate_series(10, 100, 10))::INT AS threshold
    FROM generate_series(0, 100, 10) AS weights(w)
), judged AS (
    SELECT *, l * last_weight + f * (100 - last_weight) >= threshold - 1e-9 AS accepted
    FROM settings LEFT JOIN pairs ON true
), tallies AS (
    SELECT last_weight, threshold,
        count(*) FILTER (accepted AND is_match) AS true_accepts,
        count(*) FILTER (accepted AND NOT is_match) AS false_accepts,
        count(*) FILTER (NOT accepted AND is_match) AS missed,
        if(true_accepts = 0, 0, 2 * true_accepts / (2 * true_accepts + false_accepts + missed))
        AS f1
    FROM judged GROUP BY last_weight, threshold
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, last_weight, threshold DESC) = 1 AS is_best
FROM tallies
