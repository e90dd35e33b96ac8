-- uses: registry_status_history
WITH followed AS (
    SELECT application_term, country_of_citizenship, decision_status = 'Admitted' AS admitted,
        EXISTS (FROM registry_records r WHERE r.student_id = a.student_id) AS recorded,
        (
            SELECT min(h.valid_from - a.application_submitted_date)
            FROM registry_records r JOIN registry_status_history h USING (registry_id)
            WHERE r.student_id = a.student_id AND h.current_status = 'Active'
                AND h.valid_from - a.application_submitted_date BETWEEN 0 AND 365
        ) AS wait
    FROM applications a
    WHERE citizenship_status = 'International'
)
SELECT application_term, country_of_citizenship, count(*) AS applied_count,
    count(*) FILTER (admitted) AS admitted_count,
    count(*) FILTER (admitted AND recorded) AS recorded_count,
    count(wait) FILTER (admitted) AS active_count,
    active_count / nullif(admitted_count, 0) AS yield_rate,
    median(wait::DOUBLE) FILTER (admitted) AS median_wait_days
FROM followed
GROUP BY application_term, country_of_citizenship
