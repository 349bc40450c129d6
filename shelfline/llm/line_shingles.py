"""Vectorized MinHash banding and exact Jaccard similarity over character shingles.

A line shorter than the shingle length is treated as a single shingle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfline.llm.documents import code_points, sorted_unique

EMPTY_BIN = np.uint32(2**32 - 1)

# Odd multipliers with good bit mixing: the 32- and 64-bit golden ratio, and MurmurHash3 constants.
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
AVALANCHE_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


@dataclass(frozen=True)
class LineMatchConfig:
    """Jaccard threshold and MinHash LSH parameters for detecting near-duplicate lines.

    Eight characters are about a word and a half, so unrelated lines in the same language share
    almost no shingles. With 16 bands of 6 values, two lines collide in at least one band with
    probability 0.992 at similarity 0.8, and 0.999995 at 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    band_values: int = 6

    def band_keys(self, lines: list[str]) -> np.ndarray:
        """Return one row per line, with a 64-bit key for each band of its MinHash signature."""
        banded = self._signatures(lines).reshape(
            len(lines), self.bands, self.band_values
        )
        keys = np.tile(
            np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64, (len(lines), 1)
        )
        for i in range(self.band_values):
            keys = (keys ^ banded[:, :, i]) * GOLDEN_RATIO_64
            keys ^= keys >> 29
        return keys.view(np.int64)

    def alike_in_pairs(self, left: list[str], right: list[str]) -> np.ndarray:
        """Return whether each pair ``(left[i], right[i])`` meets the Jaccard threshold."""
        sets = self._shingle_sets(left + right)
        combined = [np.concatenate(pair) for pair in zip(sets, sets[len(left) :])]
        totals, unions = np.array(
            [(len(pair), len(sorted_unique(pair))) for pair in combined]
        ).T
        return (totals - unions) / unions >= self.threshold

    def alike_across(self, probes: list[str], targets: list[str]) -> np.ndarray:
        """Return a boolean matrix of the (probe, target) pairs that meet the Jaccard threshold."""
        sets = self._shingle_sets(targets + probes)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = np.cumsum(sizes) - sizes
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        target_shingles, *probe_sets = np.split(shingle_ids, offsets[len(targets) :])
        intersections = np.empty((len(probes), len(targets)), np.int32)
        in_probe = np.zeros(len(vocabulary), np.int32)
        for i, probe_shingles in enumerate(probe_sets):
            in_probe[probe_shingles] = 1
            np.add.reduceat(
                in_probe[target_shingles], offsets[: len(targets)], out=intersections[i]
            )
            in_probe[probe_shingles] = 0
        unions = sizes[len(targets) :, None] + sizes[: len(targets)] - intersections
        return intersections / unions >= self.threshold

    def _laid_out(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the padded lines, and their lengths.

        Trailing padding allows a full shingle to be read at every character position.
        """
        padded = [line.ljust(self.shingle_chars, "\n") for line in lines]
        lengths = np.fromiter(map(len, padded), np.int64, len(lines))
        return code_points("".join(padded) + "\n" * (self.shingle_chars - 1)), lengths

    def _signatures(self, lines: list[str]) -> np.ndarray:
        """Compute one-permutation MinHash signatures, hashing each shingle once into one bin."""
        chars, lengths = self._laid_out(lines)
        hashes = np.zeros(lengths.sum(), np.uint32)
        for offset in range(self.shingle_chars):
            hashes *= GOLDEN_RATIO_32
            hashes += chars[offset : offset + len(hashes)]
        hashes = _mix_hashes(hashes)
        cross_line_indices = np.cumsum(lengths)[:, None] - np.arange(
            1, self.shingle_chars
        )
        hashes[cross_line_indices] = EMPTY_BIN
        n_bins = self.bands * self.band_values
        bins = np.repeat(np.arange(len(lines)) * n_bins, lengths)
        bins += (hashes >> 16) * np.uint32(n_bins) >> 16
        min_hashes = np.full(len(lines) * n_bins, EMPTY_BIN)
        np.minimum.at(min_hashes, bins, hashes)
        return _densify(min_hashes, n_bins)

    def _shingle_sets(self, lines: list[str]) -> list[np.ndarray]:
        """Return each line's distinct shingles as collision-free integer ids."""
        chars, lengths = self._laid_out(lines)
        shingle_ids, width = np.cumsum(np.bincount(chars) > 0)[chars], 1
        # Prefix doubling: the ids of two overlapping shorter shingles identify a longer one.
        while width < self.shingle_chars:
            if shingle_ids.max() >= 2**31:
                shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
            step = min(width, self.shingle_chars - width)
            shingle_ids = (
                shingle_ids[:-step] * (shingle_ids.max() + 1) + shingle_ids[step:]
            )
            width += step
        bounds = pairwise([0, *np.cumsum(lengths).tolist()])
        return [
            sorted_unique(shingle_ids[start : end - width + 1]) for start, end in bounds
        ]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for multiplier in AVALANCHE_MULTIPLIERS:
        hashes ^= hashes >> 15
        hashes *= multiplier
    return hashes


def _densify(min_hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence.

    This is Shrivastava's "Optimal Densification" (2017), which keeps short lines comparable.
    """
    probe_hashes = _mix_hashes(
        np.arange(1, n_bins * n_bins + 1, dtype=np.uint32)
    ).reshape(n_bins, n_bins)
    dense = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == EMPTY_BIN)
    for source_bins in probe_hashes.argsort(axis=0):
        if not len(empty_indices):
            break
        bins = empty_indices % n_bins
        dense[empty_indices] = fill_values = min_hashes[
            empty_indices - bins + source_bins[bins]
        ]
        empty_indices = empty_indices[fill_values == EMPTY_BIN]
    return dense
