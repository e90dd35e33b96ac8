-- uses: staged_texts
WITH text_columns(source_table, column_name) AS (
    SELECT 'applicant_staging', column_name FROM (DESCRIBE applicant_staging)
    WHERE column_type = 'VARCHAR'
    UNION ALL
    SELECT 'registry_staging', column_name FROM (DESCRIBE registry_staging)
    WHERE column_type = 'VARCHAR'
), texts AS (
    SELECT *, count(text) OVER (PARTITION BY source_table, column_name, text) AS repeats
    FROM staged_texts
)
SELECT source_table, column_name, count(source_row) AS row_count,
    count(source_row) - count(text) AS null_count,
    count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
    count(*) FILTER ((text LIKE ' %' OR text LIKE '% ') AND trim(text, ' ') <> '') AS padded_count,
    count(DISTINCT text) AS distinct_count, coalesce(max(repeats), 0) AS top_value_count,
    max(length(regexp_replace(text, '[^\x00-\x{FFFF}]', '..', 'g')))::INT AS max_length
FROM text_columns LEFT JOIN texts USING (source_table, column_name)
GROUP BY ALL
