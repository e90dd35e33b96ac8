"""Training, saving and applying a logistic regression with MLlib."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.literals import create_literal_df
from rosterlink.sources.warehouse import Warehouse

_PRIOR_WEIGHT = 0.01


def fit_logistic(
    examples_df: DataFrame, label_col: str, *vectorizers: Transformer
) -> PipelineModel:
    """Fit a model of the boolean ``label_col`` on the ``features`` vector from ``vectorizers``.

    A weak prior of one empty pseudo-example per class keeps the model well defined when the
    training set is empty or contains only one class.
    """
    prior_df = create_literal_df(
        examples_df.sparkSession,
        [(0.0, _PRIOR_WEIGHT), (1.0, _PRIOR_WEIGHT)],
        "label double, weight double",
    )
    weighted_df = examples_df.withColumns(
        {"label": F.col(label_col).cast("double"), "weight": F.lit(1.0)}
    )
    training_df = weighted_df.unionByName(prior_df, allowMissingColumns=True).fillna(0)
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    return Pipeline(stages=[*vectorizers, regression]).fit(training_df)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = vector_to_array(F.col("probability"))[1].alias(output_col)
    return model.transform(df).select(*df.columns, probability)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model under ``models/<name>``. It becomes current only after the write completes."""
    model_dir = f"models/{name}/model-{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{model_dir}")
    pointer_df = create_literal_df(warehouse.spark, [(model_dir,)], "folder string")
    warehouse.table(f"models/{name}").replace(pointer_df)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    pointer = warehouse.table(f"models/{name}").read().first()
    return PipelineModel.load(f"{warehouse.root}/{pointer.folder}")
