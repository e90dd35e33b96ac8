"""Bloom filtering to drop non-matching rows before a join shuffles them.

The other side's join keys are stored in a split block Bloom filter (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each key hashes to one slot of a small
table and sets one bit in each word of that slot. The filter size is capped, so additional keys only
raise the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many keys are broadcast directly, so no Bloom filter is needed.
FEW_KEYS = 100_000

# Sized for a false positive rate of about 0.1% with up to 16 million keys.
_WORDS = 8
_KEYS_PER_SLOT = 32
_MAX_SLOTS = 1 << 19


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Return all rows that match ``keys_df`` on the ``on`` columns, plus a few false positives.

    ``df`` is not shuffled. Rows with the same key are all kept or all dropped, and matching is
    null-safe. Pass an approximate ``key_count`` to avoid counting ``keys_df``.
    """
    if df.select(*on).dtypes != keys_df.select(*on).dtypes:
        raise TypeError(
            f"the keys {list(on)} of a sieve must have the same types on both sides"
        )
    key_count = keys_df.count() if key_count is None else key_count
    slot = F.pmod("_hash", min(key_count // _KEYS_PER_SLOT, _MAX_SLOTS) | 1)
    masks = [
        f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * i}) & 63))"
        for i in range(_WORDS)
    ]
    # A join cannot be pushed below a generator, so each key is hashed once instead of per word.
    key_hash = F.explode_outer(F.array(F.xxhash64(*on))).alias("_hash")
    word_aggs = (F.expr(f"bit_or({mask}) AS _word{i}") for i, mask in enumerate(masks))
    bloom_df = keys_df.select(key_hash).groupBy(slot.alias("_slot")).agg(*word_aggs)
    all_bits_set = F.expr(
        " AND ".join(f"(_word{i} & {mask}) != 0" for i, mask in enumerate(masks))
    )
    might_contain = (slot == F.col("_slot")) & all_bits_set
    return (
        df.select("*", key_hash)
        .join(F.broadcast(bloom_df), might_contain, "semi")
        .drop("_hash")
    )
