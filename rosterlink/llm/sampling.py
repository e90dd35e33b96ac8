"""Deterministic, size-capped stratified sampling and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 40
_OVERSAMPLING_FACTOR = 1.25
_COUNT_ERROR = 0.04


def held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout set. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(True))


def sample_per_label(
    df: DataFrame,
    label: Column,
    example: Column,
    max_per_label: int,
    max_labels: int = 1_000,
) -> tuple[DataFrame, dict]:
    """Return up to ``max_per_label`` distinct examples per label, and each label's total row count.

    Rows with a null label are dropped. Examples are sampled by hash during the scan of the full
    input, so the shuffle is only about the size of the sample. Duplicates share a hash, so the
    sampling rate is based on the distinct count. Raises ``ValueError`` if there are more than
    ``max_labels`` labels.
    """
    labelled = df.select(label.alias("label"), example.alias("example")).dropna(
        subset="label"
    )
    distinct_count = F.approx_count_distinct(F.xxhash64("example"), _COUNT_ERROR)
    label_stats = (
        labelled.groupBy("label")
        .agg(F.count("*"), distinct_count)
        .limit(max_labels + 1)
        .collect()
    )
    counts = {name: count for name, count, _ in label_stats}
    if len(counts) > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    if not counts:
        return labelled, counts
    thresholds = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit(
            [
                _HASH_RANGE * _OVERSAMPLING_FACTOR * max_per_label / n
                for _, _, n in label_stats
            ]
        ),
    )
    example_hash = F.pmod(F.xxhash64("example"), _HASH_RANGE)
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(example_hash, "example")
    )
    sampled = labelled.filter(example_hash < thresholds[F.col("label")]).distinct()
    return (
        sampled.withColumn("place", rank)
        .filter(F.col("place") <= max_per_label)
        .drop("place"),
        counts,
    )
