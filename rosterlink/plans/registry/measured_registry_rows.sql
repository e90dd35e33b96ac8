-- The staged registry rows with their dates read, and their texts measured in UTF-16 units.
WITH texts AS (
    SELECT DISTINCT unnest([program_start_date, program_end_date, last_status_change]) AS text
    FROM registry_staging
), spelled AS (
    SELECT text, CASE
        WHEN regexp_full_match(trim(text, ' '), '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
            THEN try_strptime(trim(text, ' ')[1:10], '%Y-%m-%d')
        WHEN regexp_full_match(trim(text, ' '), '\d\d/\d\d/\d{4}')
            THEN try_strptime(trim(text, ' '), '%m/%d/%Y')
        WHEN regexp_full_match(trim(text, ' '), '\d{8}')
            THEN try_strptime(trim(text, ' '), '%Y%m%d')
    END::DATE AS day
    FROM texts
), dates AS (
    SELECT text, CASE WHEN year(day) >= 1 THEN day END AS day,
        trim(text, ' ') <> '' AND (year(spelled.day) >= 1) IS NOT TRUE AS unreadable
    FROM spelled
)
SELECT r.*, s.day AS start_day, e.day AS end_day, c.day AS change_day,
    s.unreadable IS TRUE AS bad_start, e.unreadable IS TRUE AS bad_end,
    c.unreadable IS TRUE AS bad_change,
    length(regexp_replace(registry_id, '[^\x00-\x{FFFF}]', '..', 'g')) AS id_length,
    length(regexp_replace(student_id, '[^\x00-\x{FFFF}]', '..', 'g')) AS student_length,
    length(regexp_replace(trim(surname_primary_name, ' '), '[^\x00-\x{FFFF}]', '..', 'g'))
        AS last_length,
    length(regexp_replace(trim(given_name, ' '), '[^\x00-\x{FFFF}]', '..', 'g')) AS first_length,
    length(regexp_replace(class_of_admission, '[^\x00-\x{FFFF}]', '..', 'g')) AS class_length,
    length(regexp_replace(status, '[^\x00-\x{FFFF}]', '..', 'g')) AS status_length,
    length(regexp_replace(current_status, '[^\x00-\x{FFFF}]', '..', 'g')) AS current_status_length
FROM registry_staging r
LEFT JOIN dates s ON s.text = r.program_start_date
LEFT JOIN dates e ON e.text = r.program_end_date
LEFT JOIN dates c ON c.text = r.last_status_change
