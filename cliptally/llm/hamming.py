"""Multi-index hashing utilities for binary codes, with one lookup table per code substring."""

from typing import NamedTuple

import numpy as np


def substring_radii(radius: int, num_substrings: int) -> list[int]:
    """Return per-substring search radii that cover every code within `radius`; -1 means skip.

    By the pigeonhole principle, a code that exceeds all of these radii exceeds `radius` overall.
    """
    quotient, remainder = divmod(radius + 1, num_substrings)
    return [quotient - 1 + (i < remainder) for i in range(num_substrings)]


def bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `radius` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(2**width)) < radius + 1)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (range index, value) for every value in the given integer ranges."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    offsets = starts - (np.cumsum(lengths) - lengths)
    return range_idx, np.arange(len(range_idx)) + offsets[range_idx]


class Postings(NamedTuple):
    """Inverted index from each value of one substring to its entries."""

    firsts: np.ndarray
    counts: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, entries: np.ndarray, width: int) -> "Postings":
        counts = np.bincount(keys, minlength=2**width).astype(np.int32)
        starts = np.cumsum(counts, dtype=np.int32) - counts
        return cls(
            starts, counts, entries[np.argsort(keys, kind="stable")].astype(np.int32)
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (position in `keys`, entry) for every entry indexed under one of the keys."""
        counts = self.counts.take(keys)
        matched_idx = np.flatnonzero(counts != 0)
        range_idx, entry_idx = expand_ranges(
            self.firsts[keys[matched_idx]], counts[matched_idx]
        )
        return matched_idx[range_idx], self.entries[entry_idx]
