"""Matched, unmatched and unassigned reports, which together list every student and record once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.operators.matching import LinkSpec, NameMatcher
from rosterlink.operators.ranking import number_rows
from rosterlink.plans.linking.pairs import read_students_and_records, with_match_type
from rosterlink.sources.scratch import materialize


@dataclass(frozen=True)
class Linkage:
    """Students, latest registry records, and the one-to-one links between them."""

    students: DataFrame
    records: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls, students: DataFrame, records: DataFrame, spec: LinkSpec = LinkSpec()
    ) -> Linkage:
        """Build a linkage by matching students to registry records by name."""
        matcher = NameMatcher(
            students, records, spec, carry=records.drop("registry_id").columns
        )
        links = with_match_type(materialize(matcher.links()))
        return cls(students, matcher.right.drop("terms"), links)

    def matched_report(self) -> DataFrame:
        matched = (
            self.links.join(
                _select_prefixed_names(self.students, "student"), "student_id"
            )
            .join(_select_prefixed_names(self.records, "registry"), "registry_id")
            .select(
                "student_id",
                "student_last_name",
                "student_first_name",
                "registry_id",
                "registry_last_name",
                "registry_first_name",
                "match_score",
                "match_type",
            )
        )
        name_order = F.lower("student_last_name"), F.lower("student_first_name")
        return _build_report(
            matched,
            "Confirmed",
            F.desc("match_score"),
            *name_order,
            F.col("student_id"),
        )

    def unmatched_report(self) -> DataFrame:
        return self._left_over(self.students, "student_id", "No match found")

    def unassigned_report(self) -> DataFrame:
        return self._left_over(self.records, "registry_id", "Not assigned")

    def linked_records(self) -> DataFrame:
        """Join each link to the latest attributes of its registry record."""
        return self.links.join(
            self.records.drop("last_name", "first_name"), "registry_id"
        )

    def _left_over(self, people: DataFrame, id_column: str, status: str) -> DataFrame:
        names = people.select(id_column, "last_name", "first_name")
        unlinked = names.join(self.links, id_column, "anti")
        return _build_report(
            unlinked,
            status,
            F.lower("last_name"),
            F.lower("first_name"),
            F.col(id_column),
        )


def read_linkage(spark: SparkSession, data_dir: str) -> Linkage:
    return Linkage.of(*read_students_and_records(spark, data_dir))


@job
def matched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link with both names, ordered by descending score and then student name."""
    return read_linkage(spark, data_dir).matched_report()


@job
def unmatched_students_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students without a link, ordered by name."""
    return read_linkage(spark, data_dir).unmatched_report()


@job
def unassigned_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registry records without a link, ordered by name."""
    return read_linkage(spark, data_dir).unassigned_report()


def _select_prefixed_names(people: DataFrame, prefix: str) -> DataFrame:
    return people.selectExpr(
        f"{prefix}_id",
        f"last_name AS {prefix}_last_name",
        f"first_name AS {prefix}_first_name",
    )


def _build_report(df: DataFrame, status: str, *order_by: Column) -> DataFrame:
    with_status = df.withColumn("match_status", F.lit(status))
    return number_rows(with_status, order_by, "report_line", in_order=True)
