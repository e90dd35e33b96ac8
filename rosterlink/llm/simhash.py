"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002. Texts are read
once and never shuffled. Fingerprints are deduplicated before comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterlink.llm.arrays import concat_ranges
from rosterlink.llm.hamming import find_hamming_edges
from rosterlink.llm.tasks import (
    column,
    build_arrow_table,
    get_unused_column_name,
    with_text_columns,
)
from rosterlink.llm.texts import Words, to_utf8_bytes
from rosterlink.operators.components import connected_components
from rosterlink.operators.skew import lookup
from rosterlink.session import estimate_partition_count
from rosterlink.sources.scratch import ScratchScope, materialize

_SEED = 42
_FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column: the bits set in over half of a text's XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is a single shingle. Null or
    empty text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_text_columns(
        docs,
        text_column,
        partial(_compute_fingerprints, shingle_words),
        _FINGERPRINT_SCHEMA,
    )


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the lowest document id in the connected component. Texts with no words are
    linked normally, and long texts are not truncated. Duplicate rows are preserved. Rows with a
    null id are also linked, but never supply the component id, which is null if every id in the
    component is null. Other columns are ignored. Empty input returns an empty result.
    """
    docs = docs.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    with ScratchScope(docs.sparkSession) as scope:
        fingerprints = scope.keep(
            with_fingerprints(docs, "text", shingle_words).drop("text")
        )
        n_docs = fingerprints.count()
        n_partitions = estimate_partition_count(docs.sparkSession, n_docs)
        unique_fingerprints = materialize(
            fingerprints.groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first_id"))
            .coalesce(n_partitions)
        )
        components = connected_components(
            find_hamming_edges(unique_fingerprints, n_docs, max_distance), n_docs
        )
        with_roots = materialize(
            unique_fingerprints.join(
                components.toDF("fingerprint", "root"), "fingerprint", "left"
            )
            .withColumn("root", F.coalesce("root", "fingerprint"))
            .coalesce(n_partitions)
        )
        min_ids = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        component_ids = lookup(with_roots, min_ids, ["root"]).select(
            "fingerprint", "component_id"
        )
        component_ids = scope.keep(component_ids.coalesce(n_partitions))
    return lookup(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the full row with the lowest id in each :func:`group_near_duplicates` component.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are
    dropped.
    """
    groups = group_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance
    )
    temp_column = get_unused_column_name(docs)
    canonical_ids = groups.filter("doc_id = component_id").select(
        F.col("doc_id").alias(temp_column)
    )
    dedup_window = Window.partitionBy(column(id_column)).orderBy(column(text_column))
    return (
        docs.join(canonical_ids, column(id_column) == column(temp_column), "semi")
        .withColumn(temp_column, F.row_number().over(dedup_window))
        .filter(column(temp_column) == 1)
        .drop(temp_column)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Table:
    words = Words([text.lower() for text in to_utf8_bytes(texts)])
    word_counts = np.diff(words.offsets)
    shingle_sizes = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - shingle_sizes + 1
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = words.starts[first_words]
    ends = words.starts[first_words + np.repeat(shingle_sizes, shingle_counts)] - 1
    text_bytes = words.spaced.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], _SEED) for start, end in spans], "<u8"
    )

    # Building byte histograms per text takes an eighth of the work of counting individual bits.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return build_arrow_table(_FINGERPRINT_SCHEMA, majority_bits.view("<i8").ravel())
