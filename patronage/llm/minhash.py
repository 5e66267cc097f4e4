"""Word shingling, circulant MinHash signatures, and exact Jaccard clustering within a block of shingle sets."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from patronage.errors import InvalidSettingsError

UNIVERSE_BITS = 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that matches texts whose shingle sets have a Jaccard similarity of at least `min_percent` percent.

    The number of bands is chosen so that a pair exactly at the threshold collides in no band with probability at most
    `miss_probability`. The false negative rate is far lower for more similar pairs.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 < self.miss_probability < 1):
            raise InvalidSettingsError(
                "min_percent must be from 1 to 100, and miss_probability between 0 and 1"
            )
        if min(self.shingle_words, self.band_rows) < 1:
            raise InvalidSettingsError("shingle_words and band_rows must be at least 1")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a UTF-8 text as 64-bit hashes.

        A text with fewer than `shingle_words` words yields one shingle, and a blank text yields none. Because the
        input is bytes, `lower` only affects A to Z and `split` only recognizes ASCII whitespace.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the full signature from two permutations (C-MinHash, Li and Li 2022).

        The first permutation maps shingles to positions in the hash universe. Coordinate k is their minimum under the
        second, shifted circularly by k, so a shingle's values for all coordinates are contiguous in memory.
        """
        first_perm, shifted_perm = _permutations(
            self.seed, self.n_bands * self.band_rows
        )
        positions = first_perm[shingles >> np.uint64(64 - UNIVERSE_BITS)]
        offsets = range(0, len(positions), _SHINGLES_PER_STEP)
        return np.min(
            [
                shifted_perm[positions[i : i + _SHINGLES_PER_STEP]].min(axis=0)
                for i in offsets
            ],
            axis=0,
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty shingle set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        keys = np.arange(self.n_bands, dtype=np.uint64) << np.uint64(UNIVERSE_BITS)
        for coordinates in self.signature(shingles).reshape(self.band_rows, -1):
            keys = (keys ^ coordinates) * _MULTIPLIER
        return keys.view(np.int64)

    def classes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Label each non-empty set with the smallest index in its connected component of the similarity graph."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets, sizes)
        adjacency = 100 * intersections >= self.min_percent * (
            sizes[:, None] + sizes - intersections
        )
        labels = np.full(len(shingle_sets), -1)
        for root in range(len(shingle_sets)):
            frontier = [root] if labels[root] < 0 else []
            while len(frontier):
                labels[frontier] = root
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & (labels < 0)
                )
        return labels


@lru_cache(maxsize=2)
def _permutations(seed: int, n_coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second in which row i holds the values of i under all shifts."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(2**UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: n_coordinates - 1]]), n_coordinates
    )


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Shingles that occur in only one set are skipped, so only the off-diagonal entries are exact.
    """
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for offset in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_STEP):
        start, stop = np.searchsorted(columns, [offset, offset + _SHINGLES_PER_STEP])
        incidence = np.zeros(
            (len(shingle_sets), columns[stop - 1] - offset + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
