-- The numbers that approx_applicant_counts estimates.
SELECT ['term_country', 'term', 'country', 'all'][1 + grouping(term, country)] AS group_level,
    term AS application_term, country AS country_of_citizenship, count(DISTINCT id) AS applicants
FROM (
    SELECT student_id, application_term, country_of_citizenship FROM applications
    UNION ALL
    SELECT school_id, application_term, country_of_citizenship FROM applicant_staging
) AS everyone(id, term, country)
WHERE id IS NOT NULL AND term IS NOT NULL
GROUP BY CUBE (term, country)
