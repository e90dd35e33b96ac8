"""Active learning: select the next candidate pairs for clerical review.

Labeling a pair reduces the uncertainty in a logistic model's weights by p(1 - p) x' C x, where p
is the match probability, x the feature vector and C the covariance of the weights (D-optimal
design; see Schein and Ungar, "Active learning for logistic regression", Machine Learning 68, 2007).
This does not depend on the label, so C is updated after every selection and the next selection
targets the kind of pair the model would still be most uncertain about.

Information gains never increase as pairs are selected. Selection therefore runs on a shortlist
while its best pair beats the last computed gains outside it, and only then is the pool rescored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.functions.literals import create_literal_df
from rosterlink.learning.logistic import with_probability
from rosterlink.learning.match_model import ReviewedPairs, train_match_model
from rosterlink.learning.name_features import FEATURES, with_features
from rosterlink.operators.matching import NameMatcher
from rosterlink.plans.linking.pairs import read_students_and_records
from rosterlink.plans.review.verdicts import PAIR
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import ScratchScope, materialize

_SELECTION_SCHEMA = (
    "selection_batch int, selection_rank int, student_id string, registry_id string, "
    "match_probability double, information_gain double"
)


@job
def active_review_selection(
    spark: SparkSession, data_dir: str, batches: int = 5, batch_size: int = 20
) -> DataFrame:
    """Select batches of the unreviewed pairs that are most informative for the match model.

    Candidates are each student's best-matching record and all pairs with related names. Rerun the
    job once the reviews are complete to select with the retrained model.

    The selected pairs are a biased sample. They improve classification, but a model trained mostly
    on them gives less well calibrated probabilities than one trained on random pairs.
    """
    students, records = read_students_and_records(spark, data_dir)
    reviews = read_input(spark, data_dir, "match_reviews")
    with ScratchScope(spark):
        records = materialize(records.select("registry_id", "last_name", "first_name"))
        reviewed, best_matches = run_concurrently(
            spark,
            lambda: ReviewedPairs.of(students, records, reviews),
            lambda: materialize(NameMatcher(students, records).picks().select(*PAIR)),
        )
        model, related_pairs = run_concurrently(
            spark,
            lambda: train_match_model(reviewed.pairs),
            reviewed.profiles.related_names,
        )
        reviewed_keys = reviews.select(*PAIR).distinct()
        unreviewed_keys = materialize(
            best_matches.union(related_pairs.select(*PAIR))
            .distinct()
            .join(reviewed_keys, PAIR, "anti")
        )
        labeled_pairs, pool = (
            with_probability(model, pairs, "match_probability")
            for pairs in (
                reviewed.pairs,
                with_features(reviewed.profiles.of_pairs(unreviewed_keys)),
            )
        )
        return most_informative(labeled_pairs, pool, FEATURES, batches, batch_size)


def most_informative(
    labeled_pairs: DataFrame,
    pool: DataFrame,
    features: tuple[str, ...],
    batches: int,
    batch_size: int,
    shortlist_size: int = 20_000,
) -> DataFrame:
    """Greedily select the most informative pairs from ``pool``, given ``labeled_pairs``.

    Both inputs need a ``match_probability`` column. Each selection is the best in the entire pool;
    ``shortlist_size`` only affects the number of passes.
    """
    label_stddev = F.sqrt(F.expr("match_probability * (1 - match_probability)"))
    weighted_features = F.array(
        label_stddev, *(label_stddev * F.col(name) for name in features)
    ).alias("evidence")
    information_matrix = np.eye(len(features) + 1)
    outer_product_terms = (
        labeled_pairs.select(weighted_features)
        .selectExpr("evidence", "posexplode(evidence) AS (i, one)")
        .selectExpr("i", "one", "posexplode(evidence) AS (j, other)")
    )
    for i, j, total in (
        outer_product_terms.groupBy("i", "j").agg(F.expr("sum(one * other)")).collect()
    ):
        information_matrix[i, j] += total

    pool = materialize(pool.select(*PAIR, "match_probability", weighted_features))
    selected_rows: list[tuple] = []
    target_count = batches * batch_size
    pool_exhausted = False
    while len(selected_rows) < target_count and not pool_exhausted:
        selected_df = F.broadcast(
            create_literal_df(pool.sparkSession, selected_rows, _SELECTION_SCHEMA)
        )
        shortlist = (
            pool.join(selected_df, PAIR, "anti")
            .withColumn(
                "gain",
                F.arrow_udf(_make_information_gain_fn(information_matrix), "double")(
                    "evidence"
                ),
            )
            .orderBy(F.desc("gain"), *PAIR)
            .limit(shortlist_size)
            .toArrow()
        )
        pool_exhausted = len(shortlist) < shortlist_size
        for pair in islice(
            _select_pairs_greedily(shortlist, information_matrix, pool_exhausted),
            target_count - len(selected_rows),
        ):
            batch, rank = divmod(len(selected_rows), batch_size)
            selected_rows.append((batch + 1, rank + 1, *pair))
    return create_literal_df(pool.sparkSession, selected_rows, _SELECTION_SCHEMA)


def _select_pairs_greedily(
    shortlist: pa.Table, information_matrix: np.ndarray, is_whole_pool: bool
) -> Iterator[tuple]:
    """Yield pairs by descending gain, updating ``information_matrix`` in place for each.

    Stops as soon as a pair outside the shortlist could rank higher.
    """
    candidates = shortlist.drop_columns("evidence")
    vectors = shortlist["evidence"].combine_chunks()
    pairs = list(zip(*candidates.to_pydict().values()))
    gains = candidates["gain"].to_numpy()
    selected_indices = []
    for _ in pairs:
        best_index = min(np.flatnonzero(gains == gains.max()), key=pairs.__getitem__)
        *ids, probability, _ = pairs[best_index]
        *cutoff_ids, _, cutoff_gain = pairs[-1]
        if not is_whole_pool and (-gains[best_index], ids) > (-cutoff_gain, cutoff_ids):
            return
        information_matrix += np.outer(*[vectors[best_index].values.to_numpy()] * 2)
        yield *ids, probability, float(gains[best_index])
        selected_indices.append(best_index)
        gains = _make_information_gain_fn(information_matrix)(vectors).to_numpy().copy()
        gains[selected_indices] = -np.inf


def _make_information_gain_fn(
    information_matrix: np.ndarray,
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that computes each pair's information gain about the weights, in nats."""
    covariance = np.linalg.inv(information_matrix)

    def compute_gains(vectors):
        features = vectors.flatten().to_numpy().reshape(-1, len(covariance))
        # Round so that the ranking of tied pairs does not depend on floating-point summation order.
        return pa.array(
            np.round(np.log1p(((features @ covariance) * features).sum(axis=1)) / 2, 9)
        )

    return compute_gains
