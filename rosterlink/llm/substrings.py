"""Deduplicate word sequences across documents, keeping the earliest document's occurrences.

A single shuffle hash-partitions the documents into blocks, which are then read in three passes:

1. Sketch the word windows of each block and merge the results into a count-min sketch.
2. Group only the candidate duplicates (estimated count above one) by their words to find their
   first occurrences. The sketch never underestimates, so no duplicate is missed, and equality is
   decided on the text rather than on hashes.
3. In each block, remove the candidate windows that are not first occurrences.

Both groupings reduce map-side, and windows are never used as a join key. This avoids skew: a
passage shared by a third of the corpus costs only one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.arrays import (
    SpanHasher,
    positions_in_runs,
    concat_ranges,
    run_offsets,
)
from rosterlink.llm.count_min import SPARSE_SKETCH_SCHEMA, CountMinSketch, RepeatLookup
from rosterlink.llm.tasks import column, ship_library, build_arrow_table
from rosterlink.llm.texts import Words, to_utf8_bytes, slice_by_bytes

_MAX_WINDOWS_PER_PASSAGE = 64

# Sketches are merged in two stages when a block has fewer bytes of text per shard than this.
_MIN_BYTES_PER_SKETCH_ROW = 512

_OCCURRENCES_SCHEMA = pa.schema(
    {
        "passage": pa.binary(),
        "windows": pa.int32(),
        "estimate": pa.int64(),
        "id": pa.int64(),
        "position": pa.int64(),
    }
)
_PASSAGES_SCHEMA = _OCCURRENCES_SCHEMA.set(
    4, pa.field("positions", pa.list_(pa.int64()))
)
_WORD_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _WORD_SPANS_TYPE,
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 8 << 20,
    sketch_width_bits: int = 22,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input. Every row is returned with its deduplicated text plus ``n_words``, ``n_removed``
    and ``removed`` (the half-open ranges of removed word indices). These replace input columns of
    the same names. Whitespace between the remaining words is preserved.

    Null or empty texts have no words and are returned unchanged, as are texts without duplicates.
    A text whose words are all removed becomes empty. Duplicates within one document, or among rows
    with the same integer id, are kept. Rows with a null id are neither modified nor matched against
    other rows. Empty input produces an empty result.

    One block is created per ``block_bytes`` of text and one sketch shard per ``shard_bytes``.
    These settings and the sketch width affect performance only, never the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    doc_id = column(id_column).cast("long")
    text = column(text_column).cast("string")
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 16)).first()[0] or 0
    )
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    block_count = max(min_partitions, math.ceil(total_bytes / block_bytes))
    shard_count = max(min_partitions, math.ceil(total_bytes / shard_bytes))
    fan = math.ceil(shard_count * _MIN_BYTES_PER_SKETCH_ROW / block_bytes)
    processor = _BlockProcessor(
        window, CountMinSketch(shard_count, width_bits=sketch_width_bits, fan=fan)
    )

    passthrough_columns = [name for name in docs.columns if name != text_column]
    blocks = docs.select(
        F.pmod(F.xxhash64(F.coalesce(doc_id, F.xxhash64(text))), block_count).alias(
            "block"
        ),
        doc_id.alias("id"),
        text.alias("text"),
        F.struct(*map(column, passthrough_columns)).alias("others"),
    ).repartition("block")
    by_block = blocks.groupBy("block")

    repeats = processor.sketch.repeats(
        by_block.applyInArrow(
            lambda block: processor.count(block),
            from_arrow_schema(SPARSE_SKETCH_SCHEMA),
        )
    ).repartition("block")
    passages = by_block.cogroup(repeats.groupBy("block")).applyInArrow(
        lambda block, estimates: processor.quote(block, estimates),
        from_arrow_schema(_PASSAGES_SCHEMA),
    )
    first_occurrences = _find_first_occurrences(passages, window).select(
        F.pmod(F.xxhash64("id"), block_count).alias("block"),
        F.explode("positions").alias("position"),
        "windows",
    )
    # A union preserves its inputs' common partitioning, so the repeats are not shuffled again.
    dedup_metadata = repeats.unionByName(
        first_occurrences.repartition("block"), allowMissingColumns=True
    )
    result = by_block.cogroup(dedup_metadata.groupBy("block")).applyInArrow(
        lambda block, metadata: processor.cut(block, metadata),
        from_arrow_schema(_RESULT_SCHEMA).add(blocks.schema["others"]),
    )

    added_columns = _RESULT_SCHEMA.names[1:]
    restored_columns = {name: F.col("others")[name] for name in passthrough_columns}
    restored_columns[text_column] = F.col("text").cast("string")
    return result.select(
        *(
            restored_columns[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_columns
        ),
        *added_columns,
    )


def _find_first_occurrences(passages: DataFrame, window: int) -> DataFrame:
    """Find the runs of windows that do not occur in any document with a lower id.

    Each row describes runs of ``windows`` windows starting at ``positions`` in document ``id``.
    If a passage's exact count equals the sketch estimate for its windows, it accounts for all their
    occurrences and is resolved as a whole. Other passages are exploded and grouped by window.
    """
    grouped = (
        passages.groupBy("passage", "windows", "estimate")
        .agg(
            F.sum(F.size("positions")).alias("occurrences"),
            F.min(F.struct("id", "positions")).alias("first"),
        )
        .select("*", "first.id", "first.positions")
    )
    matches_estimate = F.col("occurrences").eqNullSafe(F.col("estimate"))
    first_per_window = (
        grouped.where(~matches_estimate)
        .withColumn("words", F.split(F.col("passage").cast("string"), " "))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .select(
            F.array_join(F.slice("words", F.col("shift") + 1, window), " ").alias(
                "window"
            ),
            "id",
            F.transform("positions", lambda start: start + F.col("shift")).alias(
                "positions"
            ),
        )
        .withColumn("place", F.rank().over(Window.partitionBy("window").orderBy("id")))
        .where("place = 1")
        .select("id", "positions", F.lit(1).alias("windows"))
    )
    return (
        grouped.where(matches_estimate)
        .select(*first_per_window.columns)
        .unionByName(first_per_window)
    )


@dataclass(frozen=True)
class _DocumentWindows:
    """Word windows for a batch of consecutive documents in a block."""

    texts: list[bytes]
    words: Words
    words_before: int
    first_words: np.ndarray
    ids: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block logic for the three passes. Positions are word indices within the block."""

    window: int
    sketch: CountMinSketch

    def count(self, block: pa.Table) -> pa.Table:
        keys = np.concatenate([batch.keys for batch in self._windows(block)])
        return self.sketch.of_block(block["block"][0].as_py(), keys)

    def quote(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Extract candidate passages: runs of windows with the same estimated count above one."""
        repeats = RepeatLookup(estimates, self.sketch.address_type)
        tables = [
            self._passages(batch, repeats) for batch in self._windows(_in_order(block))
        ]
        grouped = pa.concat_tables(tables).group_by(
            _OCCURRENCES_SCHEMA.names[:-1], use_threads=False
        )
        return grouped.aggregate([("position", "list")]).rename_columns(
            _PASSAGES_SCHEMA.names
        )

    def cut(self, block: pa.Table, metadata: pa.Table) -> pa.Table:
        block = _in_order(block)
        repeats = RepeatLookup(
            metadata.filter(pc.is_valid(metadata["shard"])), self.sketch.address_type
        )
        first_runs = metadata.filter(pc.is_valid(metadata["position"]))
        first_positions = np.sort(
            concat_ranges(
                first_runs["position"].to_numpy(), first_runs["windows"].to_numpy()
            )
        )
        results = []
        for batch in self._windows(block):
            candidates = batch.first_words[repeats.among(batch.keys)[0]]
            duplicates = candidates[
                ~np.isin(candidates + batch.words_before, first_positions, kind="table")
            ]
            results.append(_remove_windows(batch, duplicates, self.window))
        result = pa.concat_tables(results).append_column("others", block["others"])
        texts = pc.if_else(block["text"].is_valid(), result["text"], None)
        return result.set_column(0, "text", texts).combine_chunks()

    def _windows(self, block: pa.Table) -> Iterator[_DocumentWindows]:
        all_ids = block["id"].fill_null(0).to_numpy()
        has_id = block["id"].is_valid().to_numpy()
        row_offset = word_offset = 0
        for batch in slice_by_bytes(block["text"]):
            texts = to_utf8_bytes(batch)
            words = Words(texts)
            rows = slice(row_offset, row_offset + len(texts))
            window_counts = (
                np.maximum(np.diff(words.offsets) - self.window + 1, 0) * has_id[rows]
            )
            window_starts = concat_ranges(words.offsets[:-1], window_counts)
            hashes = SpanHasher(words.spaced)(
                words.starts[window_starts], words.starts[window_starts + self.window]
            )
            ids = np.repeat(all_ids[rows], window_counts)
            yield _DocumentWindows(
                texts, words, word_offset, window_starts, ids, self.sketch.keys(hashes)
            )
            row_offset += len(texts)
            word_offset += words.offsets[-1]

    def _passages(self, batch: _DocumentWindows, repeats: RepeatLookup) -> pa.Table:
        matches, estimates = repeats.among(batch.keys)
        window_starts = batch.first_words[matches]
        ids = batch.ids[matches]
        runs = run_offsets(window_starts - np.arange(len(matches)), estimates, ids)
        passage_offsets = np.flatnonzero(
            positions_in_runs(runs) % _MAX_WINDOWS_PER_PASSAGE == 0
        )
        window_counts = np.diff(passage_offsets, append=len(matches))
        starts = batch.words.starts[window_starts[passage_offsets]]
        ends = (
            batch.words.starts[
                window_starts[passage_offsets] + window_counts + self.window - 1
            ]
            - 1
        )
        word_bytes = batch.words.spaced.tobytes()
        return build_arrow_table(
            _OCCURRENCES_SCHEMA,
            [
                word_bytes[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            window_counts,
            estimates[passage_offsets],
            ids[passage_offsets],
            window_starts[passage_offsets] + batch.words_before,
        )


def _in_order(block: pa.Table) -> pa.Table:
    """Sort a block so every pass and task attempt sees the same order, regardless of the shuffle."""
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _remove_windows(
    batch: _DocumentWindows, window_starts: np.ndarray, window: int
) -> pa.Table:
    offsets = batch.words.offsets
    texts = list(batch.texts)
    removed = [[] for _ in texts]
    bounds = np.searchsorted(window_starts, offsets)
    for row in np.flatnonzero(np.diff(bounds)):
        local_starts = window_starts[bounds[row] : bounds[row + 1]] - offsets[row]
        gaps = np.diff(local_starts) > window
        starts = local_starts[np.append(True, gaps)]
        ends = local_starts[np.append(gaps, True)] + window
        removed[row] = list(zip(starts.tolist(), ends.tolist()))
        text = texts[row]
        byte_offsets = np.append(batch.words.byte_positions(row), len(text))
        retained_spans = zip(
            [0, *byte_offsets[ends].tolist()],
            [*byte_offsets[starts].tolist(), len(text)],
        )
        texts[row] = b"".join(text[start:end] for start, end in retained_spans).strip()
    removed_counts = [sum(end - start for start, end in spans) for spans in removed]
    return build_arrow_table(
        _RESULT_SCHEMA, texts, np.diff(offsets), removed_counts, removed
    )
