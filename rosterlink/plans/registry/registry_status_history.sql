-- uses: cleanse_registry
WITH daily AS (
    SELECT registry_id, last_status_change AS day, current_status
    FROM cleanse_registry
    WHERE last_status_change IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY registry_id, day ORDER BY program_start_date DESC NULLS LAST, source_row
    ) = 1
), starts AS (
    SELECT *, lag(current_status) OVER by_day AS previous_status
    FROM daily
    WINDOW by_day AS (PARTITION BY registry_id ORDER BY day)
    QUALIFY row_number() OVER by_day = 1 OR current_status IS DISTINCT FROM previous_status
)
SELECT registry_id, day AS valid_from,
    lead(day) OVER (PARTITION BY registry_id ORDER BY day) AS valid_to,
    current_status, previous_status
FROM starts
