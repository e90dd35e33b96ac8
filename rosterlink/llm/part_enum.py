"""PartEnum signatures: any two sets that meet a Jaccard threshold share at least one signature.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006. Within a size band,
similar sets differ in at most k elements. The element domain is partitioned into enough *parts*
that one must contain at most ``slack`` of those differences. Each part is subdivided into
``cells``, and each subset that omits ``slack`` cells produces a signature. At least one of these
subsets excludes all differences.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from rosterlink.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions_in_runs,
    concat_ranges,
    mix64,
)

# With wider bands, fewer sets fall into two bands, but each signature covers fewer elements.
_BAND_RATIO = Fraction(5, 4)
_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard ``threshold``. ``cells`` and ``slack`` never affect recall."""

    threshold: Fraction
    cells: int = 3
    slack: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.slack < self.cells):
            raise ValueError("need 0 < threshold <= 1 and 0 <= slack < cells")

    def signatures(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures for sets of 64-bit hashes, and each set's offset into them.

        A pair is matched in the band of its smaller set, so each set emits signatures for its own
        band, and for the band below if that could contain a similar set. Empty sets emit none.
        """
        sizes = np.diff(offsets)
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        first_band, last_band = np.searchsorted(self._tops, [min_match_sizes, sizes])
        band_counts = np.where(sizes > 0, last_band - first_band + 1, 0)
        set_ids = offsets_to_row_indices(lengths_to_offsets(band_counts))
        bands = concat_ranges(first_band, band_counts)
        part_offsets = lengths_to_offsets(self._parts[bands])

        elements = hashes[concat_ranges(offsets[set_ids], sizes[set_ids])]
        cell_counts = np.repeat(self._parts[bands] * self.cells, sizes[set_ids])
        cell_ids = (elements >> 33).view(np.int64) * cell_counts >> 31
        cell_ids += np.repeat(part_offsets[:-1] * self.cells, sizes[set_ids])
        cell_sums = np.zeros((part_offsets[-1], self.cells), np.uint64)
        np.add.at(cell_sums.ravel(), cell_ids, elements)

        subsets = list(combinations(range(self.cells), self.cells - self.slack))
        salts = mix64(
            (
                bands[offsets_to_row_indices(part_offsets)] << 40
                | positions_in_runs(part_offsets)
            ).view(np.uint64)
        )
        subset_signatures = [
            sum(
                (cell_sums[:, cell] for cell in subset),
                salts + subset_id * GOLDEN_RATIO_64 % (1 << 64),
            )
            for subset_id, subset in enumerate(subsets)
        ]
        return np.column_stack(subset_signatures).ravel(), part_offsets[
            lengths_to_offsets(band_counts)
        ] * len(subsets)

    @cached_property
    def _tops(self) -> np.ndarray:
        """The maximum set size in each band."""
        upper_bounds = [1]
        ratio = max(_BAND_RATIO, 1 / self.threshold)
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(int(upper_bounds[-1] * ratio) + 1)
        return np.array(upper_bounds)

    @cached_property
    def _parts(self) -> np.ndarray:
        """The minimum part count per band such that some part has at most ``slack`` differences."""
        difference_ratio = 1 / self.threshold - 1
        max_differences = (
            self._tops * difference_ratio.numerator // difference_ratio.denominator
        )
        return max_differences // (self.slack + 1) + 1
