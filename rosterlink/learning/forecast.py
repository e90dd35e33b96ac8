"""Forecasting admissions from past decisions."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import GPA_COLUMNS
from rosterlink.catalog import job
from rosterlink.functions.grades import four_point_gpa_or_null, rescaled_to_four_points
from rosterlink.learning.logistic import fit_logistic, save_model, with_probability
from rosterlink.sources.inputs import read_input
from rosterlink.sources.warehouse import Warehouse

MODEL_NAME = "admission_model"

_TYPICAL_GPA = 3.0

# Majors are hashed into this many buckets to avoid collecting a vocabulary.
_MAJOR_HASH_BUCKETS = 4_096


@job
def admission_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Train on decided applications submitted before ``cutoff`` and score those on or after it.

    Features cover GPAs, major and whether transcripts were received. The model is saved for use
    with :func:`score_applications`.
    """
    status = F.col("decision_status")
    submitted_date = F.col("application_submitted_date")
    applications_df = read_input(spark, data_dir, "applications").withColumn(
        "admitted", F.when(status.isin("Admitted", "Denied"), status == "Admitted")
    )
    features = _build_features()
    training_df = (
        applications_df.filter(submitted_date < cutoff)
        .dropna(subset="admitted")
        .withColumns(features)
    )
    hasher = FeatureHasher(
        inputCols=["major"], outputCol="major_slot", numFeatures=_MAJOR_HASH_BUCKETS
    )
    numeric_cols = [name for name in features if name != "major"]
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "major_slot"], outputCol="features"
    )
    model = fit_logistic(training_df, "admitted", hasher, assembler)
    save_model(Warehouse(spark, output_dir), MODEL_NAME, model)
    return score_applications(
        model, applications_df.filter(submitted_date >= cutoff)
    ).select("student_id", "application_term", "admitted", "admit_probability")


def score_applications(model: PipelineModel, applications_df: DataFrame) -> DataFrame:
    """Add the predicted ``admit_probability`` to each application."""
    scored_df = with_probability(
        model, applications_df.withColumns(_build_features()), "admit_probability"
    )
    return scored_df.select(*applications_df.columns, "admit_probability")


def _build_features() -> dict[str, Column]:
    features = {
        "major": F.lower(F.trim("application_major")),
        "transcripts_in": F.expr("double(all_transcripts_received IS TRUE)"),
        "transcripts_unknown": F.expr("double(all_transcripts_received IS NULL)"),
    }
    for name in GPA_COLUMNS:
        four_point = four_point_gpa_or_null(F.col(name))
        rescaled = rescaled_to_four_points(F.col(name))
        # Converted GPAs get their own coefficient because the conversion is only a heuristic.
        converted = F.when(four_point.isNull(), rescaled)
        features[f"{name}_plain"] = F.zeroifnull(four_point - _TYPICAL_GPA)
        features[f"{name}_converted"] = F.zeroifnull(converted - _TYPICAL_GPA)
        features[f"{name}_unknown"] = rescaled.isNull().cast("double")
    rescaled_gpas = (rescaled_to_four_points(F.col(name)) for name in GPA_COLUMNS)
    features["first_known_gpa"] = F.zeroifnull(
        F.coalesce(*rescaled_gpas) - _TYPICAL_GPA
    )
    return features
