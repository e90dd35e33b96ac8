"""Match classifier for student and registry record pairs, trained on clerical review labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.learning.logistic import (
    fit_logistic,
    load_model,
    save_model,
    with_probability,
)
from rosterlink.learning.name_features import (
    FEATURES,
    NameProfiles,
    has_duplicate_name,
    with_features,
)
from rosterlink.operators.assignment import BlockGraph, stable_assignment
from rosterlink.operators.sieve import bloom_prefilter
from rosterlink.operators.skew import skew_join
from rosterlink.plans.linking.pairs import read_students_and_records
from rosterlink.plans.review.verdicts import HELD_OUT, PAIR, labelled_pairs
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import materialize, materialize_all
from rosterlink.sources.warehouse import Warehouse

MODEL_NAME = "match_model"


@dataclass(frozen=True)
class ReviewedPairs:
    """Name profiles for all students and records, and the labelled pairs with their features."""

    profiles: NameProfiles
    pairs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ReviewedPairs:
        return cls.of(
            *read_students_and_records(spark, data_dir),
            read_input(spark, data_dir, "match_reviews"),
        )

    @classmethod
    def of(
        cls, students_df: DataFrame, records_df: DataFrame, reviews_df: DataFrame
    ) -> ReviewedPairs:
        profiles = NameProfiles.of(students_df, records_df)
        profile_dfs = (profiles.students, profiles.records)
        num_reviews = reviews_df.count()
        prefiltered_dfs = (
            bloom_prefilter(df, reviews_df, [key], num_reviews)
            for df, key in zip(profile_dfs, PAIR)
        )
        pairs_df = with_features(labelled_pairs(reviews_df, *prefiltered_dfs))
        return cls(profiles, materialize(pairs_df.drop("student", "record")))

    @property
    def training(self) -> DataFrame:
        return self.pairs.filter(f"NOT {HELD_OUT}")

    @property
    def held_out(self) -> DataFrame:
        return self.pairs.filter(HELD_OUT)


def train_match_model(labelled_df: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return fit_logistic(labelled_df, "is_match", assembler)


def score_pairs(
    spark: SparkSession, data_dir: str, output_dir: str, pairs_df: DataFrame
) -> DataFrame:
    """Predict ``match_probability`` for id pairs using the model saved under ``output_dir``."""
    model = load_model(Warehouse(spark, output_dir), MODEL_NAME)
    features_df = with_features(
        NameProfiles.of(*read_students_and_records(spark, data_dir)).of_pairs(pairs_df)
    )
    scored_df = with_probability(model, features_df, "match_probability")
    return scored_df.select(*PAIR, "match_probability")


@job
def match_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the match model, and return its probabilities for the held-out pairs."""
    reviewed = ReviewedPairs.read(spark, data_dir)
    model = train_match_model(reviewed.training)
    save_model(Warehouse(spark, output_dir), MODEL_NAME, model)
    scored_df = with_probability(model, reviewed.held_out, "match_probability")
    return scored_df.select(*PAIR, "is_match", "match_probability")


@job
def learned_links(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Link students to records one-to-one with the match model, skipping low-probability pairs.

    The model scores pairs of distinct names. Each pair that meets ``min_probability`` forms a
    block, within which the people who share those names are assigned one-to-one.
    """
    reviewed = ReviewedPairs.read(spark, data_dir)
    profiles = reviewed.profiles
    model, candidates_df = run_concurrently(
        spark,
        lambda: train_match_model(reviewed.training),
        lambda: materialize(with_features(profiles.related_names())),
    )
    matches_df = materialize(
        with_probability(model, candidates_df, "match_probability")
        .filter(F.col("match_probability") >= min_probability)
        .select(
            "student", "record", F.struct(*PAIR).alias("block"), "match_probability"
        )
    )
    graph = BlockGraph.of(
        *materialize_all(
            _get_block_members(profiles.students, matches_df, "match_probability"),
            _get_block_members(profiles.records, matches_df),
        )
    )
    return graph.named(stable_assignment(graph))


def _get_block_members(
    people_df: DataFrame, matches_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each id whose profile is in ``matches_df``, with its ``block`` and ``extra_cols``.

    A block is keyed by the lowest ids of its two profiles, so only duplicate names need a join.
    """
    id_col, profile_col = people_df.columns
    blocks_df = matches_df.select(profile_col, "block", *extra_cols)
    is_duplicate = has_duplicate_name(profile_col)
    duplicates_df = skew_join(
        people_df.filter(is_duplicate), blocks_df.filter(is_duplicate), [profile_col]
    )
    unique_df = blocks_df.filter(~is_duplicate).select(
        f"block.{id_col}", "block", *extra_cols
    )
    return unique_df.union(duplicates_df.select(*unique_df.columns))
