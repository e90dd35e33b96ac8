"""A sharded count-min sketch that scales with the data and is never transferred in dense form.

See Cormode and Muthukrishnan, "An Improved Data Stream Summary: The Count-Min Sketch", 2005. An
item's hash selects a shard and a 32-bit address, and the address selects one counter in each row of
that shard. The sketch of one input block is nearly empty, so it is shuffled in sparse form: the
addresses it updates, with their increments. Those are also the only addresses the block will query,
so the task that merges a shard computes the estimates for all blocks at once.

Once there are about as many shards as items per block, each item would be shuffled as a separate
row. To avoid this, blocks can be merged in two stages: within groups of blocks (the ``team``
column), then across groups.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.arrays import HashSet, run_offsets, mix64
from rosterlink.llm.tasks import build_arrow_table
from rosterlink.llm.texts import to_binary_array, from_binary_array

SPARSE_SKETCH_SCHEMA = pa.schema(
    dict.fromkeys(["block", "shard"], pa.int64())
    | dict.fromkeys(["addresses", "counts", "large_counts"], pa.binary())
)

# Counts are stored in one byte. This sentinel means "read the next 8-byte value in large_counts".
_LARGE_COUNT_THRESHOLD = 0xFF

_COUNTERS_PER_ITEM = 3


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of ``shards`` tables, each ``depth`` rows by at most ``2 ** width_bits`` counters.

    ``fan`` is the number of blocks per merge group. Each sparse row of a block also covers ``fan``
    shards, with addresses relative to the first of them. Each stage therefore has about ``fan``
    times fewer rows than a single-stage merge would.
    """

    shards: int
    depth: int = 4
    width_bits: int = 22
    fan: int = 1

    @property
    def address_type(self) -> type:
        return np.uint32 if self.fan == 1 else np.uint64

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each item's shard into the high 32 bits and its address into the low 32 bits."""
        return ((hashes >> 32) * self.shards & 0xFFFFFFFF00000000) | (
            hashes & 0xFFFFFFFF
        )

    def of_block(self, block: int, keys: np.ndarray) -> pa.Table:
        """Build a block's sparse sketch, with one row per non-empty range of ``fan`` shards."""
        return self._rows(block, *np.unique(keys, return_counts=True))

    def repeats(self, block_sketches: DataFrame) -> DataFrame:
        """Merge block sketches and return each block's items with an estimated count above one."""
        if self.fan > 1:
            return self._repeats_by_team(block_sketches)

        def merge(shard: pa.Table) -> pa.Table:
            addresses, _ = from_binary_array(shard["addresses"], self.address_type)
            estimates = self._estimates(addresses, _decode_counts(shard))
            repeat_indices = np.flatnonzero(estimates > 1)
            return self._answers(shard, repeat_indices, estimates[repeat_indices])

        return block_sketches.groupBy("shard").applyInArrow(
            merge, from_arrow_schema(SPARSE_SKETCH_SCHEMA)
        )

    def _repeats_by_team(self, block_sketches: DataFrame) -> DataFrame:
        """Query each group as a single block, then distribute the estimates to its blocks."""
        parent = replace(self, fan=1)
        schema = from_arrow_schema(SPARSE_SKETCH_SCHEMA)

        def combine(sketches: pa.Table) -> pa.Table:
            keys, inverse = np.unique(
                _keys(sketches, self.address_type), return_inverse=True
            )
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, inverse, _decode_counts(sketches))
            return parent._rows(sketches["team"][0].as_py(), keys, counts)

        def distribute(sketches: pa.Table, repeats: pa.Table) -> pa.Table:
            indices, estimates = RepeatLookup(repeats).among(
                _keys(sketches, self.address_type)
            )
            return self._answers(sketches, indices, estimates)

        group = F.expr(f"block div {self.fan}")
        first_shard = F.expr(f"shard - shard % {self.fan}")
        groups = block_sketches.withColumn("team", group).groupBy("team", "shard")
        results = parent.repeats(groups.applyInArrow(combine, schema)).withColumn(
            "first", first_shard
        )
        return groups.cogroup(results.groupBy("block", "first")).applyInArrow(
            distribute, schema
        )

    def _rows(
        self, block: int, sorted_keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        span = self.fan << 32
        bases = sorted_keys // span * span
        offsets = run_offsets(bases)
        addresses = (sorted_keys - bases).astype(self.address_type)
        shards = bases[offsets[:-1]] >> 32
        return _encode_sparse_sketch(
            np.full(len(shards), block), shards, addresses, counts, offsets
        )

    def _answers(
        self, sketches: pa.Table, indices: np.ndarray, estimates: np.ndarray
    ) -> pa.Table:
        """Filter the sketches to the items at ``indices``, with ``estimates`` as their counts."""
        addresses, offsets = from_binary_array(sketches["addresses"], self.address_type)
        offsets = np.searchsorted(indices, offsets)
        repeats = _encode_sparse_sketch(
            sketches["block"], sketches["shard"], addresses[indices], estimates, offsets
        )
        return repeats.filter(np.diff(offsets) > 0)

    def _estimates(self, addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
        bits = min(self.width_bits, (_COUNTERS_PER_ITEM * len(addresses)).bit_length())
        counters = np.empty(1 << bits, np.int64)
        estimates = np.full(len(addresses), np.iinfo(np.int64).max)
        for multiplier in mix64(np.arange(1, self.depth + 1, dtype=np.uint64)) | 1:
            buckets = (addresses * multiplier >> (64 - bits)).view(np.int64)
            counters.fill(0)
            np.add.at(counters, buckets, counts)
            np.minimum(estimates, counters[buckets], out=estimates)
        return estimates


class RepeatLookup:
    """A lookup index over one block's rows from :meth:`CountMinSketch.repeats`."""

    def __init__(self, repeats: pa.Table, address_type: type = np.uint32):
        repeats = repeats.sort_by("shard")
        self._keys = HashSet(_keys(repeats, address_type))
        self._estimates = _decode_counts(repeats)

    def among(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of likely repeated keys and their counts (never underestimated)."""
        key_indices, estimate_indices = self._keys.find(keys)
        return key_indices, self._estimates[estimate_indices]


def _encode_sparse_sketch(
    blocks: object,
    shards: object,
    addresses: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return build_arrow_table(
        SPARSE_SKETCH_SCHEMA,
        blocks,
        shards,
        to_binary_array(addresses, offsets),
        to_binary_array(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        to_binary_array(
            counts[large_indices].astype(np.int64),
            np.searchsorted(large_indices, offsets),
        ),
    )


def _keys(sketches: pa.Table, address_type: type) -> np.ndarray:
    addresses, offsets = from_binary_array(sketches["addresses"], address_type)
    bases = sketches["shard"].to_numpy().astype(np.uint64) << 32
    return np.repeat(bases, np.diff(offsets)) + addresses


def _decode_counts(sketches: pa.Table) -> np.ndarray:
    counts = from_binary_array(sketches["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = from_binary_array(
        sketches["large_counts"], np.int64
    )[0]
    return counts
