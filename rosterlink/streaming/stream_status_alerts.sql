-- uses: cleanse_registry
WITH versions AS (
    SELECT *, [coalesce(last_status_change, '-infinity'), coalesce(program_start_date, '-infinity')]
        AS recency
    FROM cleanse_registry
), replacements AS (
    FROM versions v WHERE NOT EXISTS (
        FROM versions earlier WHERE earlier.registry_id = v.registry_id
            AND earlier.source_row < v.source_row AND earlier.recency >= v.recency
    )
)
SELECT source_row, registry_id, lag(current_status) OVER arrivals AS old_status,
    current_status AS new_status, last_status_change
FROM replacements
WINDOW arrivals AS (PARTITION BY registry_id ORDER BY source_row)
QUALIFY row_number() OVER arrivals > 1 AND old_status IS DISTINCT FROM new_status
