"""Locate the n-th unit of a text using a Fenwick tree over blocks of its bytes.

See Fenwick, "A New Data Structure for Cumulative Frequency Tables", 1994. The tree stores two
counts per block, and only the block containing the lookup target is scanned byte by byte.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 256


class FenwickTree:
    """Prefix sums over the rows of a count matrix. All lookups are vectorized."""

    def __init__(self, counts: np.ndarray):
        # Node i (1-based) stores the sum of the (i & -i) rows ending at row i.
        self._nodes = np.pad(counts.astype(np.int64), ((1, 0), (0, 0)))
        self._steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def sums_before(self, rows: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum at each row index."""
        sums = self._nodes[rows]
        while rows.any():
            rows = rows & (rows - 1)
            sums += self._nodes[rows]
        return sums

    def descend(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the first row at which the cumulative sum of column 0 exceeds each target.

        Returns the row indices and their exclusive prefix sums.
        """
        rows = np.zeros(len(targets), np.int64)
        sums = self._nodes[rows]
        for step in reversed(self._steps):
            next_sums = sums + self._nodes.take(rows + step, axis=0, mode="clip")
            can_advance = (rows + step < len(self._nodes)) & (
                next_sums[:, 0] <= targets
            )
            rows[can_advance] += step
            sums[can_advance] = next_sums[can_advance]
        return rows, sums


class UnitIndex:
    """Converts between byte, unit and code point offsets, given masks of their starting bytes."""

    def __init__(
        self, starts_unit: np.ndarray, starts_char: np.ndarray, block: int = BLOCK_BYTES
    ):
        size, self._block = len(starts_unit), block
        flags = np.zeros((2, (size // block + 1) * block), bool)
        flags[0, :size], flags[1, :size] = starts_unit, starts_char
        # Add a sentinel unit after the last byte so the end of the last real unit can be looked up.
        flags[0, size] = True
        self._flags = flags.reshape(2, -1, block)
        self._tree = FenwickTree(
            np.bitwise_count(np.packbits(self._flags, axis=2)).sum(axis=2).T
        )

    def before_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Count the units (row 0) and code points (row 1) that start before each byte position."""
        blocks, offsets = np.divmod(positions, self._block)
        return self._tree.sums_before(blocks).T + self._within(blocks, offsets)

    def unit_starts(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting byte and code point offsets for each zero-based unit index."""
        blocks, prefix_sums = self._tree.descend(units)
        running_counts = np.cumsum(self._flags[0, blocks], axis=1, dtype=np.int32)
        offsets = np.argmax(
            running_counts > (units - prefix_sums[:, 0])[:, None], axis=1
        )
        return (
            blocks * self._block + offsets,
            prefix_sums[:, 1] + self._within(blocks, offsets)[1],
        )

    def _within(self, blocks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (
            self._flags[:, blocks] & (np.arange(self._block) < offsets[:, None])
        ).sum(axis=2)
