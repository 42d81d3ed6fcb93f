"""PartEnum signatures for set similarity joins (Arasu, Ganti and Kaushik, 2006).

Two sets with Jaccard similarity of at least ``t`` have similar sizes and a small Hamming distance.
Sets are grouped into bands by size. Within a band, elements are hashed into partitions, each split
into cells. A signature hashes a set's elements in one subset of a partition's cells, and all such
subsets are enumerated. Each differing element changes a fixed number of signatures, and a band has
more signatures than can differ between two similar sets, so similar sets always share at least one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from coverline.llm.words import mix64


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a threshold. A signature uses ``chosen`` of a partition's ``cells``."""

    threshold: Fraction
    cells: int = 3
    chosen: int = 2

    def signatures(self, elements: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield ``(band, signatures, max_mismatches)`` for each band a set of hashes can match in.

        A pair is compared in the smaller set's band, which is identified by its upper size bound.
        In that band, a similar set shares all but at most ``max_mismatches`` of these signatures.
        """
        size, t = len(elements), self.threshold
        for band in sorted({self._band(math.ceil(size * t)), self._band(size)}):
            max_match_size = math.floor(size / t) if size <= band else band
            max_distance = math.floor((size + max_match_size) * (1 - t) / (1 + t))
            num_partitions = math.floor(band * (1 - t) / t) + 1
            cell_hashes = np.zeros(num_partitions * self.cells, np.uint64)
            np.add.at(cell_hashes, elements % np.uint64(len(cell_hashes)), elements)
            subset_hashes = (
                cell_hashes.reshape(num_partitions, self.cells) @ self._subsets
            ).ravel()
            salts = mix64(np.arange(len(subset_hashes)) + (band << 32))
            yield band, subset_hashes + salts, max_distance * int(
                self._subsets[0].sum()
            )

    def _band(self, size: int) -> int:
        return int(self._band_tops[self._band_tops.searchsorted(size)])

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """Upper size bounds, spaced so that similar sets fall in the same or adjacent bands."""
        bounds = [1]
        while bounds[-1] < 1 << 30:
            bounds.append(
                math.floor((bounds[-1] + 1) / min(self.threshold, Fraction(3, 4)))
            )
        return np.array(bounds)

    @cached_property
    def _subsets(self) -> np.ndarray:
        """Indicator matrix with one column per subset of a partition's cells."""
        subsets = list(combinations(range(self.cells), self.chosen))
        return np.array(
            [[cell in s for s in subsets] for cell in range(self.cells)], np.uint64
        )
