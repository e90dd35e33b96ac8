-- uses: registry_status_history
SELECT ended.current_status AS previous_status, begun.current_status,
    count(*) AS transition_count, count(*) - count(begun.valid_to) AS still_held,
    avg(begun.valid_to - begun.valid_from) AS mean_days_held
FROM registry_status_history ended JOIN registry_status_history begun
    ON begun.registry_id = ended.registry_id AND begun.valid_from = ended.valid_to
GROUP BY ALL
