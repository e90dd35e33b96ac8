-- uses: flag_latest_versions
SELECT * EXCLUDE (record_id, source_row, is_latest) FROM flag_latest_versions WHERE is_latest
