"""Signatures for an exact Jaccard join of sets of 64-bit hashes.

Two sets may link when their symmetric difference is at most H, which
depends on their sizes.  For each band of sizes the universe of hashes is cut
into segments.  Each segment is allotted 1 (the sets must agree in it) or 2
(they may differ by one element); if the allotments add up to more than H, at
least one segment of a linked pair agrees as allotted (pigeonhole).  A set
writes one signature for each segment, and one more for every possible
deletion where 2 is allotted.

Costs decide the allotment of each band: deletions mean more signatures, but
larger and so more telling segments.  A band has a few segments more than
needed, so each set leaves out its least telling ones.  Which ones are left
out depends only on their content, so both sets of a pair agree on it, and
no pair is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import exp

import numpy as np

from mailsift.llm.words import mix

_ELEMENT = np.uint64(0x6A09E667F3BCC909)


@dataclass(frozen=True)
class Band:
    """Segments of one band of sizes: ``doubles`` of them are allotted 2."""

    first_size: int
    end_size: int
    segments: int
    doubles: int
    salts: np.ndarray


class SetIndex:
    """Signatures for links of ``100 * intersection >= percent * union``."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("percent must be between 50 and 100")
        self.percent = percent
        self.bands: list[Band] = []

    def most_difference(self, both_sizes: int) -> int:
        """Largest symmetric difference of a linked pair with this total size."""
        return (100 - self.percent) * both_sizes // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    def band(self, number: int) -> Band:
        while len(self.bands) <= number:
            first = self.bands[-1].end_size if self.bands else 1
            end = max(first + 1, -(-first * 3 // 2), -(-first * 100 // self.percent))
            need = self.most_difference(end - 1 + self.largest_partner(end - 1)) + 1
            self.bands.append(_allot(len(self.bands), first, end, need, _spare(end - 1, need)))
        return self.bands[number]

    def band_of(self, size: int) -> int:
        number = 0
        while self.band(number).end_size <= size:
            number += 1
        return number

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Signatures of a set, given as sorted distinct hashes."""
        size = len(elements)
        number = self.band_of(size)
        found = [self._in_band(self.band(number), elements, size + self.largest_partner(size))]
        if number:
            below = self.band(number - 1)
            if self.largest_partner(below.end_size - 1) >= size:
                found.append(self._in_band(below, elements, size + below.end_size - 1))
        return np.concatenate(found)

    def _in_band(self, band: Band, elements: np.ndarray, both_sizes: int) -> np.ndarray:
        place = ((elements >> np.uint64(32)) * np.uint64(band.segments) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(place, minlength=band.segments)
        ends = np.cumsum(counts)
        values = mix(elements ^ _ELEMENT)
        sums = np.zeros(len(elements) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        totals = sums[ends] - sums[ends - counts] + band.salts
        exact = mix(totals)
        spare = band.segments + band.doubles - self.most_difference(both_sizes) - 1
        single = np.arange(band.doubles, band.segments)
        if spare > 0:
            single = single[np.lexsort((exact[single], counts[single]))[spare:]]
        found = [exact[: band.doubles], exact[single]]
        if band.doubles:
            inner = ends[band.doubles - 1]
            found.append(mix(totals[place[:inner]] - values[:inner]))
        return np.concatenate(found)


def _spare(size: int, need: int) -> int:
    """How many segments to add to those needed so that a set of this size
    can leave out all of at most one element."""
    if need <= 2:
        return 0

    def missing(spare: int) -> float:
        elements = size / (need + spare)
        few = (need + spare) * exp(-elements) * (1 + elements)
        return max(0.0, few + 2 * few**0.5 - spare)

    return min(range(need + 1), key=missing)


def _allot(number: int, first: int, end: int, need: int, spare: int) -> Band:
    """The cheapest way to allot ``need + spare``: signatures written, plus a
    high price for those of at most one element, which unrelated sets share."""

    def cost(doubles: int) -> float:
        segments = need + spare - doubles
        if segments == 1:
            return segments + doubles * first
        few, more = first / segments, (end - 1) / segments
        empty_after_deletion = exp(-few) * (1 + few + few**2 / 2)
        nearly_empty = (segments - doubles) * exp(-more) * (1 + more) - spare
        return segments + doubles * few + 1000 * (doubles * empty_after_deletion + max(0.0, nearly_empty))

    doubles = min(range((need + spare) // 2 + 1), key=cost)
    segments = need + spare - doubles
    salts = mix(np.arange(1, segments + 1, dtype=np.uint64) + (np.uint64(number + 1) << np.uint64(32)))
    return Band(first, end, segments, doubles, salts)


@lru_cache(maxsize=8)
def set_index(percent: int) -> SetIndex:
    return SetIndex(percent)
