"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two similar sets differ in at most ``k`` shingles, where ``k`` depends on their sizes. For each size
band, the shingle domain is partitioned into more than ``k / 2`` groups, so in some group the sets
differ in at most one shingle. Each group is partitioned again into three cells and every pair of
cells is enumerated; one such subset excludes that shingle. A signature is the hash of a set's
shingles in one subset, so similar sets share a signature in the smaller set's band.

Extra groups allow prefix filtering: a set keeps only its most selective signatures, just enough
that ``k`` differences cannot change them all. All sets use the same ranking, so two similar sets
both keep their top-ranked shared signature. Empty and frequent signatures rank last and are rarely
needed.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from meterflow.llm.arrays import hash_words, lengths_to_offsets, iter_chunks

N_LEVELS = 8

_BITS_PER_LEVEL = 4
_CELLS_PER_GROUP = 3
_BAND_STARTS = tuple(
    accumulate(range(60), lambda start, _: (3 * start + 1) // 2, initial=1)
)
_FULL_RARITY = 1 << 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Defines near-duplicate texts by a Jaccard similarity threshold on their word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def holds(self, n_shared, size, other_size):
        """Check whether these set sizes and overlap meet the threshold. Accepts arrays and columns."""
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)

    def excess(self, max_overlap, size):
        """Return a set's overlap margin. Two sets whose margins sum below 0 cannot be similar."""
        return (100 + self.percent) * max_overlap - 2 * self.percent * size

    def most_differences(self, size: int, other_size: int | None = None) -> int:
        """Return the maximum Hamming distance to a similar set of ``other_size`` (default: any)."""
        total_size = size + (other_size or size * 100 // self.percent)
        return (100 - self.percent) * total_size // (100 + self.percent)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        for chunk in iter_chunks(texts):
            hashes, lengths = hash_words(chunk)
            for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
                width = min(self.shingle_words, end - start)
                n_shingles = end - start - width + 1 if width else 0
                shingles = hashes[start : start + n_shingles]
                for offset in range(start + 1, start + width):
                    shingles = (
                        shingles * _ODD_MULTIPLIER
                        + hashes[offset : offset + n_shingles]
                    )
                yield _sorted_distinct(_mix_hashes(shingles))


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates PartEnum signatures. No choice of settings can cause false negatives.

    Attributes:
        similarity: The similarity criteria that the signatures must detect.
        spare: The number of groups, as a multiple of the minimum. More groups make it easier to
            skip frequent shingles, but put fewer shingles in each signature.
        common_shingles: Sorted hashes of shingles that occur in many sets.
        holders: The number of sets containing each common shingle (its document frequency).
    """

    similarity: SimilarityConfig
    spare: float
    common_shingles: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    holders: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's signatures for its own band and each lower band that could hold a match."""
        return self._signed(shingles)[0]

    def graded_signatures(
        self, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return extended :meth:`signatures`, their *levels*, and the shingle count below each level.

        Level 0 is the rarest, and each subsequent level is sixteen times as frequent. A set that
        needs a frequent signature also emits each of its rarer shingles as its own signature. Two
        similar sets therefore collide at some level below which they share nothing.
        """
        signatures, rarities = self._signed(shingles)
        levels = _rarity_levels(rarities)
        shingle_levels = _rarity_levels(self._rarity(shingles))
        is_emitted = shingle_levels < levels.max(initial=0)
        levels = np.append(levels, shingle_levels[is_emitted])
        n_rarer = lengths_to_offsets(np.bincount(shingle_levels, minlength=N_LEVELS))[
            levels
        ]
        return (
            np.append(signatures, shingles[is_emitted].view(np.int64)),
            levels,
            n_rarer,
        )

    def _signed(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, similarity = len(shingles), self.similarity
        if not size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        prefix_sums = np.zeros((2, size + 1), np.uint64)
        np.cumsum(shingles, out=prefix_sums[0, 1:])
        np.cumsum(self._rarity(shingles), out=prefix_sums[1, 1:])
        own_band = _size_to_band(size)
        band_results = [
            self._in_band(
                shingles, prefix_sums, own_band, similarity.most_differences(size)
            )
        ]
        for band in range(
            _size_to_band(-(-size * similarity.percent // 100)), own_band
        ):
            max_distance = similarity.most_differences(size, _max_size_in_band(band))
            band_results.append(
                self._in_band(shingles, prefix_sums, band, max_distance)
            )
        signatures, rarities = map(np.concatenate, zip(*band_results))
        return signatures.view(np.int64), rarities

    def _in_band(
        self,
        shingles: np.ndarray,
        prefix_sums: np.ndarray,
        band: int,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        n_groups = (
            int(
                self.spare
                * self.similarity.most_differences(_max_size_in_band(band))
                / 2
            )
            + 4
        )
        n_cells = n_groups * _CELLS_PER_GROUP
        cells = np.arange(n_cells, dtype=np.uint64)
        cell_bounds = np.append(
            shingles.searchsorted(cells * np.uint64(2**64 // n_cells)), len(shingles)
        )
        cell_sums = np.diff(prefix_sums[:, cell_bounds]).reshape(
            2, n_groups, _CELLS_PER_GROUP
        )
        # Each enumerated subset is its group minus one cell.
        subset_hashes, rarities = (
            cell_sums.sum(axis=2, keepdims=True) - cell_sums
        ).reshape(2, n_cells)

        ranks = np.empty(n_cells, np.int64)
        ranks[np.argsort(~rarities, kind="stable")] = np.arange(n_cells)
        # One differing shingle changes two of a group's signatures; changing the third takes another.
        first, second, third = ranks.reshape(n_groups, _CELLS_PER_GROUP).T
        min_ranks = np.minimum(np.minimum(first, second), third)
        max_ranks = np.maximum(np.maximum(first, second), third)
        is_selected = (
            ranks
            <= np.partition(np.concatenate([min_ranks, max_ranks]), max_distance)[
                max_distance
            ]
        )
        salts = (cells[is_selected] + np.uint64((band + 1) << 48)) * _ODD_MULTIPLIER
        return subset_hashes[is_selected] + salts, rarities[is_selected]

    def _rarity(self, shingles: np.ndarray) -> np.ndarray:
        rarity = np.full(len(shingles), _FULL_RARITY, np.uint64)
        if len(self.common_shingles):
            indices = self.common_shingles[:-1].searchsorted(shingles)
            is_common = self.common_shingles[indices] == shingles
            rarity[is_common] = 1 + _FULL_RARITY // self.holders[indices[is_common]]
        return rarity


def _rarity_levels(rarities: np.ndarray) -> np.ndarray:
    _, n_bits = np.frexp(_FULL_RARITY // np.maximum(rarities, 1))
    return np.clip((n_bits.astype(np.int64) - 1) // _BITS_PER_LEVEL, 0, N_LEVELS - 1)


def _size_to_band(size: int) -> int:
    return bisect_right(_BAND_STARTS, size) - 1


def _max_size_in_band(band: int) -> int:
    return _BAND_STARTS[band + 1] - 1


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so sums of shingle hashes do not inherit their linear structure."""
    values = (values ^ (values >> np.uint64(32))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
