"""Detect benchmark contamination in documents, including copies with word-level edits.

Texts are compared as sequences of lowercased words, without punctuation; in scripts without
spaces, each character is a word. A sliding window of each item size starts at every word of a
document. Windows and items are embedded and hashed as in :mod:`rosterlink.llm.cgk` and joined on
their hash keys, and each collision is verified by exact edit distance.

A bigram count filter skips the random walks for windows that cannot match. An edit breaks at most
two word bigrams, so a match must contain a minimum number of bigrams that occur somewhere in the
benchmark. The filter does not identify the matching item and has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rosterlink.llm.arrays import GOLDEN_RATIO_64, run_offsets
from rosterlink.llm.cgk import PADDING, RandomWalks, calibrate_walks
from rosterlink.llm.tasks import (
    column,
    build_arrow_table,
    get_unused_column_name,
    with_text_columns,
)
from rosterlink.llm.texts import Terms, slice_by_bytes
from rosterlink.operators.skew import lookup, skew_join
from rosterlink.sources.scratch import ScratchScope, materialize

# Longer items are split into equal parts, at least one of which has at most its share of the edits.
_MAX_WINDOW_SIZE = 64

# Items up to this multiple of a window size share that size and its random walks.
_SIZE_RATIO = 1.5

_SLICE_BYTES = 3 << 18
_WINDOWS_PER_BATCH = 4_096
_ITEMS_PER_BATCH = 64
_BITMAP_WORDS_PER_HASH = 16
_MOST_BITMAP_WORDS = 1 << 21

_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "edits": pa.int32(), "start": pa.int64(), "end": pa.int64()}
)
_MATCHES_SCHEMA = pa.schema({"matches": pa.list_(_MATCH_TYPE)})
_PATTERN_TYPE = pa.struct(
    {"offset": pa.int64(), "symbols": pa.list_(pa.int64()), "edits": pa.int64()}
)
_PARSED_ITEM_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "pairs": pa.list_(pa.int64()),
        "patterns": pa.list_(_PATTERN_TYPE),
    }
)
_WINDOW_KEY_TYPE = pa.struct({"at": pa.int64(), "key": pa.int64()})


@dataclass(frozen=True)
class _SizeClass:
    """A window size, the (length, max edits) shapes of its patterns, and its random walks."""

    size: int
    shapes: set[tuple[int, int]]
    walks: RandomWalks


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_edit_share: float = 0.2,
    recall: float = 0.95,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    A document contains an item if some span can be turned into the item by replacing, deleting or
    inserting at most ``max_edit_share`` of the item's words. Rows have ``doc_id``, ``item_id``, the
    fewest ``edits`` found, and the half-open character span from ``start`` to ``end``. Exact copies
    are always found, and copies at the edit limit with a probability of about ``recall``.

    Every item with at least one word is searched for; items too short to allow an edit must match
    exactly. Ties go to the span that ends first. Null and empty documents have no matches, and long
    documents are searched in full. Items that share an ID are reported once, but duplicate
    documents are reported separately. Null IDs are passed through, other columns are ignored, and
    an empty input returns an empty result.

    Documents are scanned once, and only those with a likely collision are processed further. The
    benchmark stays distributed regardless of its size, and at most two 16 MB bitmaps are broadcast.
    """
    if not (0 <= max_edit_share < 0.5 and 0 < recall <= 1):
        raise ValueError("need 0 <= max_edit_share < 0.5 and 0 < recall <= 1")
    docs = docs.select(
        column(id_column).alias("doc_id"),
        column(text_column).cast("string").alias("text"),
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    items = with_text_columns(
        items, "text", partial(_parse_items, max_edit_share), _PARSED_ITEM_SCHEMA
    )
    with ScratchScope(docs.sparkSession) as scope:
        items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
        patterns = items.select("item", "n_words", F.inline("patterns"))
        size_classes = _build_size_classes(patterns, max_edit_share, recall)
        item_keys = materialize(_compute_item_keys(patterns, size_classes))
        filters = _BitmapFilter(items.select(F.explode("pairs"))), _BitmapFilter(
            item_keys.select("key")
        )
        candidate_docs = _find_candidate_documents(docs, size_classes, *filters)
        return scope.keep(
            _verified(
                candidate_docs,
                _candidates(candidate_docs, item_keys, items),
                max_edit_share,
            )
        )


def with_excerpts(benchmark: DataFrame, words: int = 16, step: int = 4) -> DataFrame:
    """Add sliding-window excerpts (length ``words``, stride ``step``) under each item's ID.

    Searching for excerpts also detects items that were partially removed from a document.
    """
    tokens = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    last_start = F.size("words") - words + 1
    starts = F.array_append(F.sequence(F.lit(1), last_start, F.lit(step)), last_start)
    excerpts = (
        benchmark.select("item_id", tokens.alias("words"))
        .where(last_start > 1)
        .withColumn("first", F.explode(starts))
        .select("item_id", F.array_join(F.slice("words", F.col("first"), words), " "))
    )
    return benchmark.select("item_id", "text").union(excerpts)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options: object
) -> DataFrame:
    """Drop rows whose ID is reported by :func:`find_benchmark_items`, leaving the rest unchanged.

    Rows that share an ID are kept or dropped together. Rows with a null ID cannot be verified as
    clean, so they are dropped.
    """
    join_key = get_unused_column_name(docs)
    matches = find_benchmark_items(docs, benchmark, id_column, **options)
    return docs.where(column(id_column).isNotNull()).join(
        matches.select(F.col("doc_id").alias(join_key)),
        column(id_column) == column(join_key),
        "anti",
    )


def _build_size_classes(
    patterns: DataFrame, max_edit_share: float, recall: float
) -> list[_SizeClass]:
    """Build the non-empty size classes. Pattern length is capped, so few shapes are collected."""
    shapes = list(
        map(tuple, patterns.select(F.size("symbols"), "edits").distinct().collect())
    )
    sizes = _compute_window_sizes()
    return [
        _SizeClass(
            size,
            {shape for shape in shapes if sizes[shape[0]] == size},
            _get_walks(size, max_edit_share, recall),
        )
        for size in sorted({sizes[length] for length, _ in shapes})
    ]


@cache
def _get_walks(size: int, max_edit_share: float, recall: float) -> RandomWalks:
    lengths = (
        n
        for n, window_size in enumerate(_compute_window_sizes())
        if window_size == size
    )
    worst_case_length = max(
        lengths, key=lambda length: int(max_edit_share * length) / length
    )
    return calibrate_walks(
        size, worst_case_length, int(max_edit_share * worst_case_length), recall
    )


def _compute_item_keys(
    patterns: DataFrame, size_classes: list[_SizeClass]
) -> DataFrame:
    def hash_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size_class in size_classes:
                subset = batch.filter(batch["size"].to_numpy() == size_class.size)
                prefixes = (
                    subset["head"]
                    .flatten()
                    .to_numpy()
                    .astype(np.uint32)
                    .reshape(-1, size_class.size)
                )
                metadata = subset.select(["item", "n_words", "offset"])
                for offset, keys in size_class.walks.keys_in_parts(prefixes):
                    rows = metadata.take(offset + np.arange(keys.size) % keys.shape[1])
                    yield rows.append_column(
                        "key", pa.array(keys.ravel().view(np.int64))
                    )

    size = F.lit(_compute_window_sizes())[F.size("symbols")]
    with_prefixes = patterns.withColumns(
        {"size": size, "head": F.slice("symbols", 1, size)}
    )
    return with_prefixes.mapInArrow(
        hash_patterns, "item long, n_words long, offset long, key long"
    )


class _BitmapFilter:
    """A hash membership filter of at most 16 MB, with false positives but no false negatives."""

    def __init__(self, hashes: DataFrame):
        size = min(
            _MOST_BITMAP_WORDS,
            1 << (_BITMAP_WORDS_PER_HASH * hashes.count()).bit_length(),
        )
        words = (
            hashes.toDF("hash")
            .groupBy(F.pmod(F.shiftright("hash", 6), size).alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
            .toArrow()
        )
        self._words = np.zeros(size, np.int64)
        self._words[words["place"].to_numpy()] = words["bits"].to_numpy()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        words = self._words.take(hashes >> 6 & len(self._words) - 1)
        return np.flatnonzero(words >> (hashes & 63) & 1)


def _find_candidate_documents(
    docs: DataFrame,
    size_classes: list[_SizeClass],
    bigram_filter: _BitmapFilter,
    key_filter: _BitmapFilter,
) -> DataFrame:
    """Return documents with ``windows`` whose keys may match an item, each with a ``row`` ID."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (size_classes, bigram_filter, key_filter)
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_by_bytes(batch["text"], _SLICE_BYTES):
                chunk = batch[: len(texts)]
                batch = batch[len(texts) :]
                if hits := list(_compute_window_keys(Terms(texts), *broadcast.value)):
                    rows, *windows = np.hstack(hits)
                    order = np.argsort(rows)
                    offsets = run_offsets(rows[order]).astype(np.int32)
                    windows = pa.StructArray.from_arrays(
                        windows, fields=list(_WINDOW_KEY_TYPE)
                    ).take(order)
                    lists = pa.ListArray.from_arrays(offsets, windows)
                    yield chunk.take(rows[order[offsets[:-1]]]).append_column(
                        "windows", lists
                    )

    windows_schema = from_arrow_schema(
        pa.schema({"windows": pa.list_(_WINDOW_KEY_TYPE)})
    )
    candidate_docs = docs.mapInArrow(
        hash_windows, StructType([*docs.schema, *windows_schema])
    )
    candidate_docs = materialize(
        candidate_docs.withColumn("row", F.monotonically_increasing_id())
    )
    broadcast.destroy()
    return candidate_docs


def _candidates(
    candidate_docs: DataFrame, item_keys: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each document's colliding items in batches, with the item-sized regions to verify."""
    collisions = (
        skew_join(candidate_docs.select("row", F.inline("windows")), item_keys, ["key"])
        .groupBy("row", "item")
        .agg(F.expr("collect_set(greatest(0, at - offset) div n_words) AS stretches"))
    )
    item_rank = F.dense_rank().over(Window.partitionBy("row").orderBy("item_id"))
    return (
        lookup(collisions, items.select("item", "item_id", "text"), ["item"], "inner")
        .withColumn("bundle", F.floor(item_rank / _ITEMS_PER_BATCH))
        .groupBy("row", "bundle")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(item_id, text, stretches))) AS candidates"
            )
        )
    )


def _verified(
    candidate_docs: DataFrame, candidates: DataFrame, max_edit_share: float
) -> DataFrame:
    @F.arrow_udf(from_arrow_schema(_MATCHES_SCHEMA)["matches"].dataType)
    def verify(texts: pa.Array, batches: pa.Array) -> pa.Array:
        results = []
        for chunk in slice_by_bytes(texts):
            terms = Terms(chunk)
            for row in range(len(chunk)):
                results.append(
                    _verify_candidates(
                        terms, row, batches[len(results)].values, max_edit_share
                    )
                )
        return pa.array(results, pa.list_(_MATCH_TYPE))

    joined = lookup(candidates, candidate_docs.drop("windows"), ["row"], "inner")
    # A non-outer explode would add a filter on the matches and evaluate the UDF twice.
    matches = F.inline_outer(verify("text", "candidates"))
    return joined.select("doc_id", matches).dropna(subset="edits")


def _parse_items(max_edit_share: float, texts: pa.Array) -> pa.Table:
    """Extract each item's bigrams and search patterns (the whole item, or equal parts if long)."""
    terms, bigrams, patterns = Terms(texts), [], []
    symbols = _to_symbols(terms)
    all_bigrams = _hash_bigrams(terms).view(np.int64)
    for start, length in zip(terms.offsets.tolist(), np.diff(terms.offsets).tolist()):
        n_parts, edits = math.ceil(length / _MAX_WINDOW_SIZE), int(
            max_edit_share * length
        )
        parts = np.array_split(np.arange(length), n_parts) if n_parts else []
        patterns.append(
            [(int(p[0]), symbols[start + p].tolist(), edits // n_parts) for p in parts]
        )
        bigrams.append(all_bigrams[start : start + max(0, length - 1)])
    return build_arrow_table(
        _PARSED_ITEM_SCHEMA, np.diff(terms.offsets), bigrams, patterns
    )


def _compute_window_keys(
    terms: Terms,
    size_classes: list[_SizeClass],
    bigram_filter: _BitmapFilter,
    key_filter: _BitmapFilter,
) -> Iterator[np.ndarray]:
    """Yield the text indices, window starts and keys for window keys that may match an item."""
    symbols = _to_symbols(terms)
    prefix_sums = _cumulative_known_pairs(
        len(symbols), bigram_filter.find(_hash_bigrams(terms))
    )
    for size_class in size_classes:
        batches = _windows(
            symbols, terms.offsets, prefix_sums, size_class.shapes, size_class.size
        )
        for rows, starts, windows in batches:
            for offset, keys in size_class.walks.keys_in_parts(windows):
                hits = key_filter.find(keys.ravel())
                indices = offset + hits % keys.shape[1]
                if len(hits):
                    yield np.stack(
                        [
                            rows[indices],
                            starts[indices],
                            keys.ravel()[hits].view(np.int64),
                        ]
                    )


def _verify_candidates(
    terms: Terms, row: int, candidates: pa.StructArray, max_edit_share: float
) -> list:
    ids, texts, regions = candidates.flatten()
    items, best = Terms(texts), {}
    for i, (item_id, item_regions) in enumerate(
        zip(ids.to_pylist(), regions.to_pylist())
    ):
        words = items.spelled(*items.offsets[i : i + 2])
        for region in sorted(item_regions):
            _update_best_match(
                best,
                terms,
                row,
                item_id,
                words,
                int(max_edit_share * len(words)),
                region,
            )
    return list(best.values())


def find_closest_span(
    item: list[str], text: list[str], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) for the span of ``text`` closest to ``item``.

    Returns None if no span is within ``max_edits``. Uses Sellers' dynamic programming algorithm,
    with each cell packed as ``edits * radix + start``.
    """
    word_ids = {word: i for i, word in enumerate(text)}
    item_tokens = [word_ids.get(word, -1) for word in item]
    if item_tokens.count(-1) > max_edits:
        return None
    text_tokens = np.array([word_ids[word] for word in text])
    radix = len(text) + 1
    cells = np.arange(radix)
    gap_costs = np.arange(radix) * radix
    for word in item_tokens:
        diagonal = cells[:-1] + radix * (text_tokens != word)
        cells += radix
        np.minimum(cells[1:], diagonal, out=cells[1:])
        cells = np.minimum.accumulate(cells - gap_costs) + gap_costs
    end = int(cells.argmin())
    edits, start = divmod(int(cells[end]), radix)
    return (edits, start, end) if edits <= max_edits else None


def _update_best_match(
    best: dict,
    terms: Terms,
    row: int,
    item_id: int,
    words: list[str],
    max_edits: int,
    region: int,
) -> None:
    """Record the item's match in this text region, unless ``best`` has one at least as close."""
    if item_id in best and best[item_id][1] == 0:
        return
    offset = terms.offsets[row] + max(0, region * len(words) - max_edits)
    stop = min(terms.offsets[row + 1], offset + 2 * len(words) + 3 * max_edits)
    match = find_closest_span(words, terms.spelled(offset, stop), max_edits)
    if match and (item_id not in best or match[0] < best[item_id][1]):
        edits, start, end = match
        span = np.array([terms.starts[offset + start], terms.ends[offset + end - 1]])
        best[item_id] = (item_id, edits, *(span - terms.text_starts[row]).tolist())


def _compute_window_sizes() -> list[int]:
    """Return the search window sizes, indexed by pattern length starting at 0."""
    sizes = [0]
    for length in range(1, _MAX_WINDOW_SIZE + 1):
        sizes.append(length if length > _SIZE_RATIO * sizes[-1] else sizes[-1])
    return sizes


def _cumulative_known_pairs(words: int, bigram_indices: np.ndarray) -> np.ndarray:
    counts = np.zeros(words + _MAX_WINDOW_SIZE + 1, np.int32)
    counts[bigram_indices + 1] = 1
    return np.cumsum(counts, out=counts)


def _windows(
    symbols: np.ndarray,
    offsets: np.ndarray,
    prefix_sums: np.ndarray,
    shapes: set,
    size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, start within the text, symbols) for candidate windows."""
    candidate_starts = _find_candidate_starts(prefix_sums, offsets, shapes)
    for batch_start in range(0, len(candidate_starts), _WINDOWS_PER_BATCH):
        starts = candidate_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
        rows = np.searchsorted(offsets, starts, "right") - 1
        positions = starts[:, None] + np.arange(size)
        in_text = positions < offsets[rows + 1, None]
        windows = np.where(in_text, symbols.take(positions, mode="clip"), PADDING)
        yield rows, starts - offsets[rows], windows


def _find_candidate_starts(
    prefix_sums: np.ndarray, offsets: np.ndarray, shapes: set[tuple[int, int]]
) -> np.ndarray:
    """Return the word positions that pass the bigram filter for any (length, max edits) shape."""
    n_words, candidates = offsets[-1], []
    for length, edits in shapes:
        min_bigrams = length - 1 - 2 * edits
        bigram_counts = (
            prefix_sums[length - 1 : length - 1 + n_words] - prefix_sums[:n_words]
        )
        starts = np.flatnonzero(bigram_counts >= min_bigrams)
        ends = (
            np.minimum(
                starts + length, offsets[np.searchsorted(offsets, starts, "right")]
            )
            - 1
        )
        candidates.append(
            starts[prefix_sums[ends] - prefix_sums[starts] >= min_bigrams]
        )
    return np.unique(np.concatenate(candidates))


def _to_symbols(terms: Terms) -> np.ndarray:
    return terms.hashes.astype(np.uint32) | 1


def _hash_bigrams(terms: Terms) -> np.ndarray:
    return terms.hashes[:-1] * GOLDEN_RATIO_64 + terms.hashes[1:]
