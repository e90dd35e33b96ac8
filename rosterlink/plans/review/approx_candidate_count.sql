-- uses: candidate_pair_features
SELECT 'either' AS pair_kind, count(*) AS estimated_pairs FROM candidate_pair_features
UNION ALL SELECT 'last', count(*) FROM candidate_pair_features WHERE last_shared > 0
UNION ALL SELECT 'first', count(*) FROM candidate_pair_features WHERE first_shared > 0
