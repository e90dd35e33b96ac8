SELECT 'applicant_staging' AS source_table, source_row, 'school_id' AS column_name, batch_id
FROM applicant_staging WHERE school_id IS NULL
UNION
SELECT 'applicant_staging', source_row, 'application_term', batch_id
FROM applicant_staging WHERE application_term IS NULL
UNION
SELECT 'registry_staging', source_row, 'registry_id', batch_id
FROM registry_staging WHERE registry_id IS NULL
