"""Small edge-case tables with nulls, ties, duplicates, hot keys and malformed values.

All people, contact details and corrupted strings here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

_WORDS = (
    "ko ko KO li Na ana anna Jo-Ann José José o'neil silva silvia Жуков zhukov 𠕢𠖪 𠕢𠟤 a\tb"
).split(" ")
_LONG_NAME_WORDS = "ko li b c d e f g h i j k".split()
_DATE_TEXTS = [
    *("2024-01-15", " 2024-01-31 ", "2024-01-15 09:30:00", "02/01/2024", "20231231")
    * 4,
    *(
        "2019-06-30",
        "2026-02-01",
        "2024-02-29",
        "0001-01-01",
        "9999-12-31",
        "",
        "  ",
        None,
    )
    * 2,
]
_BAD_DATE_TEXTS = [
    "2024-02-30",
    "31/12/2024",
    "pending",
    "2024-1-5",
    "2024-01-15 24:00:00",
]
_STATUSES = ["Active", "Active", "Initial", "active", "Completed", "", None]
_DECISIONS = [
    "Admitted",
    "Admitted",
    "Denied",
    "Pending",
    "Withdrawn",
    "admitted",
    None,
]
_TERMS = ["Fall 2023", "fall 2023", "Spring 2024", "Fall 2024 ", ""]
_EMAILS = [
    "a@example.org",
    " A@example.org ",
    "b@example.org",
    "c@example.org",
    "",
    " ",
    None,
]
_GRADES = [3.9, 3.5, 3.0, 2.4, 4.0, 8.5, 91.0, 0.0, -1.0, float("nan"), None]
_HEADERS = [
    "Registry_ID,Given_Name,Status",
    '"CURRENT_STATUS","registry_id",Status',
    "Registry_ID, Student_ID,registry_id",
    "Surname_Primary_Name,,Program_End_Date",
    'Registry_ID,"Given"Name,Status',
    "",
    None,
]
_LINES = [
    "V1,Ana,Active",
    '"V2","Silva, ""Ana""",""',
    ",,",
    ' V3 ,"""",𠕢',
    "V4,Ana",
    "V5,Ana,Active,",
    'V6,A"na,Active',
    'V7,"Ana" ,Active',
    'V8,"Ana,Active',
    'V9,"' + 'x,""y' * 2000 + '",Active',
    "END",
    "",
    None,
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_edge_case(edge_cases, default, probability=0.04):
        return choice(edge_cases) if rng.random() < probability else default

    def random_name():
        words = rng.choices([*_WORDS, ""], k=choice([1, 1, 1, 2, 2, 3]))
        long_name = " ".join(rng.sample(_LONG_NAME_WORDS, choice([4, 7, 10])))
        default = choice(["ko", " ".join(words), " ".join(words)])
        return maybe_edge_case(
            [None, "", " ", long_name, long_name, long_name], default, 0.25
        )

    def maybe_boundary_text(default, limit):
        at_limit = "𠕢" * (limit // 2)
        over_limit = "𠕢" * (limit // 2 + 1)
        return maybe_edge_case(
            [at_limit, over_limit, f" {at_limit} ", "x" * (limit + 1)], default
        )

    def random_date():
        offset = timedelta(days=choice([0, 1, 31, 45, 396, 410, 427]))
        return maybe_edge_case([None], date(2022, 12, 1) + offset, 0.1)

    existing_ids = [f"S{i}" for i in range(1, 71)] + ["7", "V3", ""]

    def random_student_id():
        edge_cases = [None, " S1", "s1", "S123456789"]
        return maybe_edge_case(
            edge_cases,
            choice(["S2", choice(existing_ids), f"N{rng.randrange(40)}"]),
            0.15,
        )

    def random_person():
        return {
            "first_name": random_name(),
            "last_name": random_name(),
            "phone_cell_country_code": choice([1, 1, 12, None]),
            "phone_cell_number": choice([23, 3, None, rng.randrange(30)]),
        }

    def random_application():
        return {
            "application_submitted_date": random_date(),
            "application_major": choice(["Art", "art", "Law", None]),
            "cumulative_gpa": choice(_GRADES),
            "last_60_hours_gpa": choice(_GRADES),
            "graduate_gpa": choice(_GRADES),
            "all_transcripts_received": choice([True, False, None]),
            "citizenship_status": choice(
                ["International", "International", "Citizen", None]
            ),
            "country_of_citizenship": choice(["Aland", "Borea", "", None]),
        }

    def make_staging_metadata(index):
        hours = choice([0, 23, 90 * 24, 90 * 24 + 1, 180 * 24, 400 * 24])
        return {
            "source_row": index * 7 - 20,
            "batch_id": choice([0, index // 2, index // 2]),
            "exported_at": datetime(2024, 3, 1) + timedelta(hours=hours),
        }

    students = [
        {"student_id": s, "email_address": choice(_EMAILS), **random_person()}
        for s in existing_ids
    ]
    keys = {(choice([*existing_ids, "N1"]), choice(_TERMS)) for _ in range(80)}
    keys |= {("S2", f"Term {i}") for i in range(30)}
    applications = [
        dict(
            random_application(),
            student_id=s,
            application_term=t,
            decision_status=choice(_DECISIONS),
        )
        for s, t in sorted(keys)
    ]
    applicants = [
        {
            **make_staging_metadata(i),
            **random_person(),
            **random_application(),
            "school_id": maybe_edge_case([None], random_student_id(), 0.1),
            "last_name": maybe_boundary_text(random_name(), 100),
            "email_email_address": maybe_boundary_text(choice(_EMAILS), 255),
            "application_term": maybe_edge_case(
                [None], maybe_boundary_text(choice(_TERMS), 50)
            ),
            "decision_status_guid": maybe_boundary_text(choice(_DECISIONS), 100),
        }
        for i in range(130)
    ]
    records = [
        {
            "registry_id": f"V{i}",
            "student_id": choice([None, "S2", random_student_id()]),
            "class_of_admission": choice(["F-1", None]),
            "program_start_date": random_date(),
            "program_end_date": maybe_edge_case([date.max], random_date(), 0.1),
            "current_status": choice(_STATUSES),
            "last_status_change": random_date(),
        }
        for i in range(0, 120, 2)
    ]

    def random_date_text():
        return maybe_edge_case(_BAD_DATE_TEXTS, choice(_DATE_TEXTS))

    def random_registry_id():
        return choice(
            ["V0000000000", f"V{rng.randrange(110)}", f"V{rng.randrange(110)}"]
        )

    versions = [
        {
            **make_staging_metadata(i),
            "registry_id": maybe_edge_case(
                [None, "V12345678901", ""], random_registry_id()
            ),
            "student_id": choice([None, random_student_id(), random_student_id()]),
            "surname_primary_name": maybe_boundary_text(random_name(), 100),
            "given_name": random_name(),
            "class_of_admission": maybe_boundary_text("F-1", 50),
            "program_start_date": random_date_text(),
            "program_end_date": random_date_text(),
            "status": maybe_boundary_text(choice(_STATUSES), 50),
            "current_status": maybe_boundary_text(choice(_STATUSES), 50),
            "last_status_change": random_date_text(),
        }
        for i in range(260)
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, header in enumerate(_HEADERS)
        for line_no, line in enumerate([header, *_LINES], start=1)
    ]
    headerless_line = {"file_id": 99, "line_no": 2, "line": "a,b,c"}
    reviews = [
        {
            "review_id": i,
            "student_id": choice(["S2", "N1", *existing_ids[:12]]),
            "registry_id": f"V{rng.randrange(16)}",
            "is_match": choice([True, False, None]),
            "reviewed_at": datetime(2024, 1, choice([1, 2])),
        }
        for i in range(200)
    ]
    for i in range(24):
        former_id = f"F{i}"
        other_id = f"F{rng.randrange(24)}"
        registry_id = f"W{i}"
        submitted_date = choice([date(2021, 12, 31)] * 5 + [date(2022, 1, 1), None])
        export_fields = {
            "exported_at": datetime(2021, 12, 31, 23) + timedelta(hours=i % 9 == 0)
        }
        students.append({"student_id": former_id, **random_person()})
        applications.append(
            dict(
                applications[0],
                student_id=former_id,
                application_submitted_date=submitted_date,
            )
        )
        if i % 4:
            link = {"registry_id": registry_id, "student_id": former_id}
            records.append({**link, "current_status": choice(_STATUSES)})
            versions.append(
                {
                    **make_staging_metadata(300 + i),
                    **link,
                    "student_id": other_id,
                    **export_fields,
                }
            )
            reviews.append(
                {**reviews[0], **link, "review_id": 300 + i, "student_id": other_id}
            )
    return {
        "students": students,
        "applications": applications,
        "registry_records": records,
        "applicant_staging": applicants
        + rng.choices(applicants, k=8)
        + [applicants[3]] * 30,
        "registry_staging": versions,
        "registry_export_lines": [*lines, *lines[:9], headerless_line],
        "match_reviews": reviews,
    }
