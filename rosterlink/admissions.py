"""The admissions data model: three keyed tables and the staging feeds that populate them."""

from datetime import date

from rosterlink.specs import ColumnSpec, StagingMap, TableSpec

# The registry exports draft records for many different people under this single id.
PLACEHOLDER_REGISTRY_ID = "V0000000000"

# Default as-of date for reports.
REPORT_DATE = date(2024, 1, 1)

GPA_COLUMNS = ("cumulative_gpa", "last_60_hours_gpa", "graduate_gpa")

STUDENTS = TableSpec(
    "students",
    (
        ColumnSpec("student_id", "string", 9),
        ColumnSpec("first_name", "string", 100),
        ColumnSpec("last_name", "string", 100),
        ColumnSpec("email_address", "string", 255),
        ColumnSpec("phone_cell_country_code", "int"),
        ColumnSpec("phone_cell_number", "bigint"),
    ),
    key=("student_id",),
)

APPLICATIONS = TableSpec(
    "applications",
    (
        ColumnSpec("student_id", "string", 9, refers_to="students"),
        ColumnSpec("application_submitted_date", "date"),
        ColumnSpec("application_term", "string", 50),
        ColumnSpec("application_major", "string", 255),
        ColumnSpec("decision_status", "string", 100),
        ColumnSpec("cumulative_gpa", "double"),
        ColumnSpec("last_60_hours_gpa", "double"),
        ColumnSpec("graduate_gpa", "double"),
        ColumnSpec("all_transcripts_received", "boolean"),
        ColumnSpec("citizenship_status", "string", 50),
        ColumnSpec("country_of_citizenship", "string", 100),
    ),
    key=("student_id", "application_term"),
)

_RECORD_ATTRIBUTES = (
    ColumnSpec("class_of_admission", "string", 50),
    ColumnSpec("program_start_date", "date"),
    ColumnSpec("program_end_date", "date"),
    ColumnSpec("current_status", "string", 50),
    ColumnSpec("last_status_change", "date"),
)

REGISTRY_RECORDS = TableSpec(
    "registry_records",
    (
        ColumnSpec("registry_id", "string", 11),
        ColumnSpec("student_id", "string", 9, refers_to="students"),
        *_RECORD_ATTRIBUTES,
    ),
    key=("registry_id",),
)

# The latest version of each registry record, with the person's names. Input to name matching.
LATEST_REGISTRY = TableSpec(
    "latest_registry",
    (
        ColumnSpec("registry_id", "string", 11),
        ColumnSpec("last_name", "string", 100),
        ColumnSpec("first_name", "string", 100),
        *_RECORD_ATTRIBUTES,
    ),
    key=("registry_id",),
)

# In dependency order: parent tables precede the tables that reference them.
KEYED_TABLES = (STUDENTS, APPLICATIONS, REGISTRY_RECORDS)

STUDENTS_STAGING_MAP = StagingMap(
    "applicant_staging",
    STUDENTS,
    {"student_id": "school_id", "email_address": "email_email_address"},
)
APPLICATIONS_STAGING_MAP = StagingMap(
    "applicant_staging",
    APPLICATIONS,
    {"student_id": "school_id", "decision_status": "decision_status_guid"},
)
REGISTRY_RECORDS_STAGING_MAP = StagingMap("registry_staging", REGISTRY_RECORDS)
LATEST_REGISTRY_STAGING_MAP = StagingMap(
    "registry_staging",
    LATEST_REGISTRY,
    {
        "last_name": "surname_primary_name",
        "first_name": "given_name",
        "current_status": "status",
    },
    trimmed=("last_name", "first_name"),
)

_REVIEWS_SCHEMA = """
    review_id bigint, student_id string, registry_id string,
    is_match boolean, reviewer string, reviewed_at timestamp_ntz
"""

INPUT_SCHEMAS = {
    **{spec.name: spec.ddl for spec in KEYED_TABLES},
    "applicant_staging": """
        source_row bigint, batch_id bigint, exported_at timestamp_ntz,
        school_id string, first_name string, last_name string, email_email_address string,
        phone_cell_country_code int, phone_cell_number bigint,
        application_submitted_date date, application_term string, application_major string,
        decision_status_guid string,
        cumulative_gpa double, last_60_hours_gpa double, graduate_gpa double,
        all_transcripts_received boolean, citizenship_status string, country_of_citizenship string
    """,
    "registry_staging": """
        source_row bigint, batch_id bigint, exported_at timestamp_ntz,
        registry_id string, student_id string, surname_primary_name string, given_name string,
        class_of_admission string, program_start_date string, program_end_date string,
        status string, current_status string, last_status_change string
    """,
    "registry_export_lines": "file_id bigint, line_no bigint, line string",
    "match_reviews": _REVIEWS_SCHEMA,
    "overseas_students": "entry_id bigint, student_id string, first_name string, last_name string",
    "overseas_reviews": _REVIEWS_SCHEMA,
}
