-- uses: registry_status_history
SELECT last_day(month) AS month_end, current_status, count(*) AS record_count,
    count(*) FILTER (valid_from >= month) AS entered_count
FROM generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months(month)
JOIN registry_status_history
    ON valid_from <= last_day(month) AND (valid_to IS NULL OR valid_to > last_day(month))
GROUP BY ALL
