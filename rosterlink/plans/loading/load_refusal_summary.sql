-- uses: measured_applicant_rows, measured_registry_rows, load_students
WITH people AS (
    SELECT DISTINCT school_id, first_name, last_name, email_email_address, phone_cell_country_code,
        phone_cell_number, id_length, first_length, last_length, email_length
    FROM measured_applicant_rows ANTI JOIN students ON student_id = school_id
    WHERE school_id IS NOT NULL
), known AS (
    SELECT student_id FROM load_students
), tested(target_table, tests) AS (
    SELECT 'students', MAP {
        'too_long student_id': id_length > 9,
        'too_long first_name': first_length > 100,
        'too_long last_name': last_length > 100,
        'too_long email_address': email_length > 255,
        'repeated_key student_id': count(*) OVER (PARTITION BY school_id) > 1
    } FROM people
    UNION ALL
    SELECT 'applications', MAP {
        'missing student_id': school_id IS NULL,
        'missing application_term': m.application_term IS NULL,
        'too_long student_id': id_length > 9,
        'too_long application_term': term_length > 50,
        'too_long application_major': major_length > 255,
        'too_long decision_status': decision_length > 100,
        'too_long citizenship_status': citizenship_length > 50,
        'too_long country_of_citizenship': country_length > 100,
        'repeated_key student_id+application_term':
            count(id_length + term_length) OVER (PARTITION BY school_id, m.application_term) > 1,
        'stored_key student_id+application_term': a.student_id IS NOT NULL,
        'unknown_reference student_id': school_id IS NOT NULL AND school_id NOT IN (FROM known)
    } FROM measured_applicant_rows m
    LEFT JOIN applications a ON a.student_id = school_id AND a.application_term = m.application_term
    UNION ALL
    SELECT 'registry_records', MAP {
        'missing registry_id': registry_id IS NULL,
        'too_long registry_id': id_length > 11,
        'too_long student_id': student_length > 9,
        'too_long class_of_admission': class_length > 50,
        'too_long current_status': current_status_length > 50,
        'bad_date program_start_date': bad_start,
        'bad_date program_end_date': bad_end,
        'bad_date last_status_change': bad_change,
        'repeated_key registry_id': count(registry_id) OVER (PARTITION BY registry_id) > 1,
        'unknown_reference student_id': student_id IS NOT NULL AND student_id NOT IN (FROM known)
    } FROM measured_registry_rows ANTI JOIN registry_records USING (registry_id)
), failed AS (
    SELECT target_table, len(faults) = 1 AS sole, string_split(unnest(faults), ' ') AS fault
    FROM (SELECT *, [test.key FOR test IN map_entries(tests) IF test.value] AS faults FROM tested)
)
SELECT target_table, fault[2] AS column_name, fault[1] AS problem, count(*) AS refused_rows,
    count(*) FILTER (sole) AS sole_fault_rows
FROM failed GROUP BY ALL
