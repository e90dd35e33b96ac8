-- uses: staged_texts, measured_registry_rows
WITH measured AS (
    SELECT *,
        if(column_name IN ('surname_primary_name', 'given_name'), trim(text, ' '), text) AS loaded,
        length(regexp_replace(loaded, '[^\x00-\x{FFFF}]', '..', 'g'))::INT AS units,
        CASE WHEN column_name IN ('school_id', 'student_id') THEN 9
            WHEN column_name = 'registry_id' THEN 11
            WHEN column_name IN ('application_term', 'class_of_admission') THEN 50
            WHEN column_name LIKE '%status' THEN 50
            WHEN column_name IN ('decision_status_guid', 'country_of_citizenship') THEN 100
            WHEN column_name LIKE '%name' THEN 100
            WHEN column_name IN ('email_email_address', 'application_major') THEN 255
        END AS max_length
    FROM staged_texts
)
SELECT source_table, source_row, column_name, 'too_long' AS problem, text AS staged_value,
    units AS measured_length
FROM measured WHERE units > max_length
UNION
SELECT source_table, source_row, column_name, 'bad_date', text, NULL
FROM staged_texts JOIN measured_registry_rows USING (source_row)
WHERE CASE column_name WHEN 'program_start_date' THEN bad_start
    WHEN 'program_end_date' THEN bad_end WHEN 'last_status_change' THEN bad_change END
