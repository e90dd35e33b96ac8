"""Exact top-k inner product search over vectors bucketed by L2 norm.

Vectors are range-sorted by norm and split into fixed-size bands. The highest-norm band is searched
first to set a score threshold for each query. Increasingly large batches of bands follow, each
searched only for the queries whose results it could still improve. A task processes one band and
one query block, so neither side is broadcast or collected, and duplicate vectors can span bands.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.llm.arrays import to_padded_matrices
from rosterlink.llm.bucket_scan import TOLERANCE, BucketScan
from rosterlink.llm.tasks import column, ship_library
from rosterlink.operators.ranking import number_rows, top_per_key
from rosterlink.sources.scratch import (
    IterationCheckpointer,
    ScratchScope,
    materialize,
    materialize_counted,
)

_BAND_GROWTH_FACTOR = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(
    df: DataFrame, vector_column: str = "embedding", scale: int = 64
) -> DataFrame:
    """Quantize each component x to floor(scale * x). Non-finite components become null.

    The job fails if a finite component overflows a 64-bit integer after scaling.
    """

    def quantize_component(x: Column) -> Column:
        overflow_error = F.raise_error(
            F.concat(F.lit("a component does not fit into 64 bits: "), x)
        )
        quantized = F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale))
        return quantized.when(F.abs(x) < math.inf, overflow_error)

    vector = column(vector_column).cast("array<double>")
    return df.withColumn(vector_column, F.transform(vector, quantize_component))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    band_components: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and an integer vector; other columns are ignored. A query never
    matches the vector with the same id, and ties are broken by lowest id. If there are fewer than
    ``k`` candidates, all are returned. An empty input produces an empty result.

    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Rows
    are deduplicated by id, keeping the lexicographically smallest vector. Vectors may have any
    length, but the job fails if a score overflows 64 bits. Each task holds about
    ``band_components`` vector components from each side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    with ScratchScope(spark) as scope:
        vectors = materialize(_filter_valid_vectors(vectors, id_column, vector_column))
        queries = materialize(_filter_valid_vectors(queries, id_column, vector_column))
        num_vectors, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        band_size = max(1, band_components // (dimensions or 1))
        vectors = number_rows(vectors, [F.desc("length"), "id"], "place")
        top_k = spark.createDataFrame([], f"{_RESULT_SCHEMA}, rank int").limit(0)
        checkpointer = IterationCheckpointer(spark)
        start, num_bands = 0, math.ceil(num_vectors / band_size)
        while start < num_bands:
            stop = min(num_bands, max(1, _BAND_GROWTH_FACTOR * start))
            max_norm = vectors.filter(F.col("place") == start * band_size + 1).first()[
                "length"
            ]
            active_queries, num_active = materialize_counted(
                _filter_active_queries(queries, top_k, k, max_norm)
            )
            if not num_active:
                break
            banded = vectors.filter(
                F.col("place").between(start * band_size + 1, stop * band_size)
            )
            banded = banded.withColumn("band", F.expr(f"(place - 1) div {band_size}"))
            cores_per_band = spark.sparkContext.defaultParallelism // (stop - start)
            num_blocks = max(
                math.ceil(num_active / band_size), min(num_active, cores_per_band)
            )
            matches = _search(active_queries, banded, num_blocks, range(start, stop), k)
            candidates = matches.unionByName(top_k.drop("rank"))
            top_k = checkpointer.advance(
                top_per_key(
                    candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
                )
            )
            start = stop
        return scope.keep(top_k.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.select(
            column(id_column).cast("long").alias("id"),
            column(vector_column).cast("array<long>").alias("vector"),
        )
        .filter(F.col("id").isNotNull() & squared_norm.isNotNull())
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", F.sqrt(squared_norm))
    )


def _filter_active_queries(
    queries: DataFrame, top_k: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Keep queries with no k-th score yet, or one that a vector of norm ``max_norm`` can reach."""
    thresholds = top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor_score", "vec_id AS floor_id"
    )
    is_reachable = F.col("floor_score") <= F.col("length") * max_norm * (1 + TOLERANCE)
    return queries.join(thresholds, "id", "left").filter(
        F.coalesce(is_reachable, F.lit(True))
    )


def _search(
    queries: DataFrame, vectors: DataFrame, num_blocks: int, bands: range, k: int
) -> DataFrame:
    def search_band(block: pa.Table, band: pa.Table) -> pa.Table:
        query_matrix, vector_matrix = to_padded_matrices(
            block["vector"], band["vector"]
        )
        thresholds = (
            block["floor_score"].fill_null(np.iinfo(np.int64).min).to_numpy(),
            block["floor_id"].fill_null(0).to_numpy(),
        )
        scanner = BucketScan(block["id"].to_numpy(), query_matrix, thresholds, k)
        scanner.scan(band["id"].to_numpy(), vector_matrix)
        return pa.table(list(scanner.results()), names=["query_id", "vec_id", "score"])

    band_ids = F.explode(
        F.sequence(F.lit(bands[0]), F.lit(bands[-1])).cast("array<long>")
    )
    block_ids = F.explode(
        F.sequence(F.lit(0), F.lit(num_blocks - 1)).cast("array<long>")
    )
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
    return (
        queries.withColumn("band", band_ids)
        .groupBy("band", "block")
        .cogroup(vectors.withColumn("block", block_ids).groupBy("band", "block"))
        .applyInArrow(search_band, _RESULT_SCHEMA)
    )
