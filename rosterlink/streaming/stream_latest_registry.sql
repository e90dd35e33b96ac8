-- uses: flag_latest_versions
SELECT * EXCLUDE (record_id, source_row, is_latest), source_row,
    count(*) OVER (PARTITION BY registry_id) AS version_count
FROM flag_latest_versions
QUALIFY is_latest
