-- uses: cleanse_registry
SELECT row_number() OVER (ORDER BY source_row) AS record_id, *,
    row_number() OVER (
        PARTITION BY registry_id
        ORDER BY last_status_change DESC NULLS LAST, program_start_date DESC NULLS LAST, source_row
    ) = 1 AS is_latest
FROM cleanse_registry
