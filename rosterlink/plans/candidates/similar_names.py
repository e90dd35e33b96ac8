"""Fuzzy name matching between students and registry records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.functions.names import word_tokens
from rosterlink.functions.spelling import sorted_words
from rosterlink.operators.buckets import join_by_distinct_values
from rosterlink.operators.edit_distance import edit_distance_pairs
from rosterlink.operators.matching import LinkSpec
from rosterlink.operators.trigram_similarity import similar_trigram_pairs
from rosterlink.operators.weighted_similarity import (
    compute_idf_weights,
    weighted_jaccard_pairs,
)
from rosterlink.plans.linking.pairs import read_matcher, read_students_and_records
from rosterlink.sources.scratch import materialize, materialize_all


@job
def misspelled_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all student-record pairs whose full names have an edit distance of 1 or 2."""
    last, first = (
        F.nullif(F.lower(F.trim(c)), F.lit("")) for c in ("last_name", "first_name")
    )

    def find_misspellings(left: DataFrame, right: DataFrame) -> DataFrame:
        return edit_distance_pairs(left, right).filter("edit_distance > 0")

    sides = _read_comparison_values(spark, data_dir, F.concat(last, F.lit(" "), first))
    pairs = join_by_distinct_values(*sides, find_misspellings)
    return pairs.select("student_id", "registry_id", "edit_distance")


@job
def approx_similar_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Match students to records by trigram similarity, ignoring word order. May miss some pairs."""
    words = F.nullif(sorted_words(F.col("last_name"), F.col("first_name")), F.lit(""))
    match_fn = partial(similar_trigram_pairs, threshold=threshold)
    pairs = join_by_distinct_values(
        *_read_comparison_values(spark, data_dir, words), match_fn
    )
    return pairs.select("student_id", "registry_id", "similarity")


@job
def rarity_weighted_candidates(
    spark: SparkSession, data_dir: str, threshold: float = 0.55
) -> DataFrame:
    """Find all student-record pairs whose IDF-weighted Jaccard similarity meets ``threshold``."""
    matcher = read_matcher(spark, data_dir, LinkSpec(tokenizer=word_tokens))
    corpus = matcher.left.select("terms").unionByName(matcher.right.select("terms"))
    pairs = join_by_distinct_values(
        matcher.left.selectExpr("student_id", "terms AS value"),
        matcher.right.selectExpr("registry_id", "terms AS value"),
        partial(
            weighted_jaccard_pairs,
            weights=materialize(compute_idf_weights(corpus)),
            threshold=threshold,
        ),
    )
    return pairs.select("student_id", "registry_id", "shared_terms", "similarity")


def _read_comparison_values(
    spark: SparkSession, data_dir: str, value: Column
) -> list[DataFrame]:
    """Read the id and comparison ``value`` for students and records, dropping rows with nulls."""
    students, records = read_students_and_records(spark, data_dir)
    sides = materialize_all(
        students.select("student_id", value.alias("value")),
        records.select("registry_id", value.alias("value")),
    )
    return [df.dropna() for df in sides]
