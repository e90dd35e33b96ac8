from datetime import date

import pytest

from rosterlink import cli
from rosterlink.catalog import get_all_jobs
from tests.support import write_tables


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_parameters_become_typed_options():
    parse = cli.build_parser().parse_args
    assert parse(["link_students", "in", "--strict"]).strict is True
    assert parse(["stream_links", "in", "--files-per-batch", "3"]).files_per_batch == 3
    assert parse(["max_score_assignment", "in"]).quality == 0.95
    with pytest.raises(SystemExit):
        parse(["missing_transcripts", "in", "--report-date", "soon"])


def test_runs_job_with_options_and_writes_result(spark, tmp_path, monkeypatch):
    application = {"student_id": "S1", "application_term": "Fall"}
    data_dir = write_tables(
        tmp_path,
        applications=[{**application, "application_submitted_date": date(2030, 1, 1)}],
    )
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "missing_transcripts",
            data_dir,
            "--report-date",
            "2030-01-11",
            "--result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).collect() == [
        ("S1", "Fall", None, None, 10, 1, False)
    ]
