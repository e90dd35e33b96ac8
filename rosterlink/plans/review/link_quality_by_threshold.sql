-- uses: match_types, link_students, labelled_pairs
WITH outcomes AS (
    SELECT match_score, is_match
    FROM link_students FULL JOIN labelled_pairs USING (student_id, registry_id)
), judged AS (
    SELECT t.match_score AS min_score, is_match, (o.match_score >= min_score) IS TRUE AS accepted
    FROM match_types t LEFT JOIN outcomes o ON true
)
SELECT min_score,
    count(*) FILTER (accepted AND is_match) AS true_links,
    count(*) FILTER (accepted AND NOT is_match) AS false_links,
    count(*) FILTER (NOT accepted AND is_match) AS missed_links,
    count(*) FILTER (accepted AND is_match IS NULL) AS unreviewed_links,
    true_links / nullif(true_links + false_links, 0) AS link_precision,
    true_links / nullif(true_links + missed_links, 0) AS link_recall
FROM judged GROUP BY min_score
