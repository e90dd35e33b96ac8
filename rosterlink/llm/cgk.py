"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding.

See Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime", 2016. A random walk emits its current symbol, then advances
or stays based on a random bit derived from the symbol and the step. Walks over similar sequences
resynchronize after each edit, so their outputs are close in Hamming distance. An LSH key samples a
few positions of one output, and independent walks are added until enough similar pairs share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rosterlink.llm.arrays import GOLDEN_RATIO_64, mix64

# Symbols are non-zero 32-bit hashes. A walk never advances past the padding value.
PADDING = 0

_MAX_SAMPLES = 4
_MAX_WALKS = 512
_CALIBRATION_TRIALS = 400
_WALKS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RandomWalks:
    """CGK parameters per step and walk: a multiplier for the random bits and a sampling flag."""

    multipliers: np.ndarray
    sampled: np.ndarray

    @staticmethod
    def draw(
        window_size: int, num_walks: int, num_samples: int, rng: np.random.Generator
    ) -> RandomWalks:
        # A walk takes two steps per symbol on average. Later steps would mostly emit padding.
        num_steps = 2 * window_size
        multipliers = (
            rng.integers(1 << 32, size=(num_steps, num_walks, 1), dtype=np.uint32) | 1
        )
        return RandomWalks(
            multipliers,
            rng.random((num_steps, num_walks)).argsort(axis=0) < num_samples,
        )

    def __len__(self) -> int:
        return self.sampled.shape[1]

    def first(self, num_walks: int) -> RandomWalks:
        return RandomWalks(
            self.multipliers[:, :num_walks].copy(), self.sampled[:, :num_walks].copy()
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute the LSH keys, with one row per walk and one column per window."""
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING)
        positions = np.tile(np.arange(len(windows)) * padded.shape[1], (len(self), 1))
        seeds = np.arange(len(self), dtype=np.uint64) + _MAX_WALKS * windows.shape[1]
        keys = np.tile(seeds[:, None], len(windows))
        for multipliers, is_sampled in zip(self.multipliers, self.sampled):
            symbols = padded.take(positions)
            sampled_walks = np.flatnonzero(is_sampled)
            keys[sampled_walks] = (
                keys[sampled_walks] * GOLDEN_RATIO_64 + symbols[sampled_walks]
            )
            symbols *= multipliers
            symbols >>= 31
            positions += symbols
        return mix64(keys)

    def keys_in_parts(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start index and :meth:`keys` of each batch of windows."""
        batch_size = _WALKS_PER_BATCH // len(self)
        for start in range(0, len(windows), batch_size):
            yield start, self.keys(windows[start : start + batch_size])


def calibrate_walks(
    window_size: int, pattern_length: int, num_edits: int, target_recall: float
) -> RandomWalks:
    """Calibrate walks over the first ``window_size`` symbols of patterns of ``pattern_length``.

    Uses the fewest walks for which ``target_recall`` of the trial patterns share a key with a copy
    that has ``num_edits`` random edits. Trials use random symbols, so the walks are data-independent.
    """
    rng = np.random.default_rng(window_size)
    patterns = rng.integers(
        1, 1 << 32, size=(_CALIBRATION_TRIALS, pattern_length), dtype=np.uint32
    )
    edited_patterns = np.array(
        [
            _apply_random_edits(pattern, num_edits, rng)[:window_size]
            for pattern in patterns
        ]
    )
    for num_samples in range(_MAX_SAMPLES, -1, -1):
        walks = RandomWalks.draw(window_size, _MAX_WALKS, num_samples, rng)
        has_collision = np.logical_or.accumulate(
            walks.keys(patterns[:, :window_size]) == walks.keys(edited_patterns)
        )
        indices_meeting_recall = np.flatnonzero(
            has_collision.mean(axis=1) >= target_recall
        )
        if len(indices_meeting_recall):
            break
    return walks.first(indices_meeting_recall[0] + 1)


def _apply_random_edits(
    pattern: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, deletions and insertions, then pad with random symbols."""
    symbols = pattern.tolist()
    random_symbols = rng.integers(1, 1 << 32, size=2 * num_edits).tolist()
    for edit_type in rng.integers(3, size=num_edits):
        position = rng.integers(len(symbols))
        num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[edit_type]
        symbols[position : position + num_deleted] = [
            random_symbols.pop()
        ] * num_inserted
    return np.array(symbols + random_symbols, np.uint32)
