"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from rosterlink.catalog import get_all_jobs
from rosterlink.operators.ranking import top_per_key
from rosterlink.plans.registry.versions import read_latest
from tests.support import make_name_matcher


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def collect_job_outputs(spark, data_dir, job_name):
    """Run a job and return every DataFrame it writes, followed by its result."""
    outputs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        outputs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_write):
        outputs.append(get_all_jobs()[job_name](spark, data_dir))
    return outputs


@pytest.mark.parametrize(
    "name",
    ["matched_report", "scored_pairs", "token_block_sizes", "overlapping_programs"],
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partitions(
    spark, sample_dir, plan_of, name
):
    outputs = collect_job_outputs(spark, sample_dir, name)
    assert len(outputs) > 1
    for df in outputs:
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|SinglePartition", plan_of(df)
        )


def test_report_is_not_sorted_again_after_row_numbering(spark, sample_dir, plan_of):
    assert not re.search(
        "Exchange|Sort", plan_of(get_all_jobs()["matched_report"](spark, sample_dir))
    )


def test_links_and_counts_reuse_right_side_block_aggregate(spark, plan_of):
    matcher = make_name_matcher(spark, [("S", "Ko", "Ana")], [("V", "Ko", "Li")])
    matcher.blocks.summarize_once()
    right_names_dir = matcher.right.inputFiles()[0].split("/")[-2]
    assert right_names_dir in plan_of(matcher.right_members())
    assert right_names_dir not in plan_of(matcher.links()) + plan_of(
        matcher.pair_counts()
    )


def test_read_latest_prunes_columns_parses_once_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(read_latest(spark, sample_dir))
    assert "exported_at" not in plan and "student_id" not in plan
    assert "partial_max_by" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert plan.count("try_cast(") == 3


def test_snapshot_and_quarantine_share_one_scan_and_one_write(
    spark, sample_dir, plan_of
):
    scan_df, _ = collect_job_outputs(spark, sample_dir, "latest_registry")
    plan = plan_of(scan_df)
    assert "partial_max_by" in plan
    assert plan.count("try_cast(") == 3


def test_load_splits_valid_and_rejected_rows_in_one_pass(spark, sample_dir, plan_of):
    outputs = collect_job_outputs(spark, sample_dir, "load_registry")
    staging_plans = [
        plan_of(df) for df in outputs if "registry_staging" in "".join(df.inputFiles())
    ]
    assert sum("class_of_admission" in plan for plan in staging_plans) == 1


def test_top_per_key_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    assert "row_number(), 5, Partial" in plan_of(
        top_per_key(df, ["key"], ["id"], 5, "n")
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(get_all_jobs()["compliance_exceptions"](spark, sample_dir))
    assert "EqualTo(current_status,Active)" in plan
    assert "EqualTo(decision_status,Admitted)" in plan
    assert "cumulative_gpa" not in plan
