-- The staged applicant rows with their texts measured in UTF-16 units.
SELECT *,
    length(regexp_replace(school_id, '[^\x00-\x{FFFF}]', '..', 'g')) AS id_length,
    length(regexp_replace(first_name, '[^\x00-\x{FFFF}]', '..', 'g')) AS first_length,
    length(regexp_replace(last_name, '[^\x00-\x{FFFF}]', '..', 'g')) AS last_length,
    length(regexp_replace(email_email_address, '[^\x00-\x{FFFF}]', '..', 'g')) AS email_length,
    length(regexp_replace(application_term, '[^\x00-\x{FFFF}]', '..', 'g')) AS term_length,
    length(regexp_replace(application_major, '[^\x00-\x{FFFF}]', '..', 'g')) AS major_length,
    length(regexp_replace(decision_status_guid, '[^\x00-\x{FFFF}]', '..', 'g')) AS decision_length,
    length(regexp_replace(citizenship_status, '[^\x00-\x{FFFF}]', '..', 'g')) AS citizenship_length,
    length(regexp_replace(country_of_citizenship, '[^\x00-\x{FFFF}]', '..', 'g')) AS country_length,
    (id_length <= 9 AND greatest(first_length, last_length, 0) <= 100
        AND coalesce(email_length, 0) <= 255) IS TRUE AS person_fits,
    (id_length <= 9 AND term_length <= 50 AND coalesce(major_length, 0) <= 255
        AND greatest(decision_length, country_length, 0) <= 100
        AND coalesce(citizenship_length, 0) <= 50) IS TRUE AS application_fits
FROM applicant_staging
