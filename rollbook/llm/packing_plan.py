"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Pieces of equal length are interchangeable, so the histogram is sufficient. Each step exhausts or
nearly exhausts one length, so runtime and plan size scale with the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from math import comb
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT = 3


class Pattern(NamedTuple):
    """A layout shared by `n_sequences` sequences. `pieces` maps length to count per sequence."""

    pieces: Counter
    n_sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack all pieces into patterns, using exact fits first and best-fit decreasing for the rest.

    Successive rounds fill gaps with single pieces, then pairs, then triples. Later rounds can
    consume short pieces that would have helped pack the remainder, so a candidate plan is built
    after each round and the one with the fewest sequences is returned.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    inventory = _PieceInventory(histogram, capacity)
    exact_fits, plans = [], []
    for max_pieces in range(1, _MAX_COMPLEMENT + 1):
        for length in sorted(inventory.histogram(), reverse=True):
            while inventory.count(length) and (
                pieces := _fill_sequence(inventory, length, capacity, max_pieces)
            ):
                exact_fits.append(Pattern(pieces, inventory.take_all(pieces)))
        plans.append(exact_fits + best_fit_decreasing(inventory.histogram(), capacity))
    return min(
        reversed(plans), key=lambda plan: sum(pattern.n_sequences for pattern in plan)
    )


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    by_gap = [(capacity, Pattern(Counter(), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap, pattern = by_gap.pop(
                bisect_left(by_gap, length, key=lambda entry: entry[0])
            )
            n_per_sequence = min(gap // length, remaining)
            n_filled = min(pattern.n_sequences, remaining // n_per_sequence)
            remaining -= n_per_sequence * n_filled
            filled = Pattern(
                pattern.pieces + Counter({length: n_per_sequence}), n_filled
            )
            unchanged = Pattern(pattern.pieces, pattern.n_sequences - n_filled)
            for entry in ((gap - n_per_sequence * length, filled), (gap, unchanged)):
                if entry[1].n_sequences:
                    insort(by_gap, entry, key=lambda entry: entry[0])
    return [pattern for _, pattern in by_gap if pattern.pieces]


class _PieceInventory:
    """Counts of unpacked pieces, with an index of the sums reachable by up to three lengths.

    `_ways[k, total]` is the number of k-tuples of available lengths that sum to `total`. These are
    the coefficients of the k-th power of a polynomial, so they can be updated with the binomial
    theorem when a length is added or removed.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            if count:
                self._counts[length] = count
                self._index(length, 1)

    def count(self, length: int) -> int:
        return int(self._counts[length])

    def histogram(self) -> dict[int, int]:
        return {
            length: count for length, count in enumerate(self._counts.tolist()) if count
        }

    def take_all(self, pieces: Counter) -> int:
        """Remove as many complete copies of `pieces` as possible and return the number removed."""
        n_copies = min(self.count(length) // count for length, count in pieces.items())
        for length, count in pieces.items():
            self._counts[length] -= count * n_copies
            if not self._counts[length]:
                self._index(length, -1)
        return n_copies

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the longest unreserved piece length up to `max_length`, or 0 if there is none."""
        return int(np.flatnonzero(self._spare(max_length, reserved)).max(initial=0))

    def complement(self, gap: int, n_pieces: int, reserved: Counter) -> Counter | None:
        """Return `reserved` plus `n_pieces` pieces that sum to `gap`, or None if impossible.

        Lengths with the most available pieces are tried first.
        """
        if not self._ways[n_pieces, gap]:
            return None
        if not n_pieces:
            return reserved
        available = self._spare(gap, reserved)
        lengths = np.flatnonzero(
            (available > 0) & (self._ways[n_pieces - 1, gap::-1] > 0)
        )[::-1]
        for length in lengths[np.argsort(-available[lengths], kind="stable")].tolist():
            candidate = reserved + Counter([length])
            if pieces := self.complement(gap - length, n_pieces - 1, candidate):
                return pieces
        return None

    def _spare(self, max_length: int, reserved: Counter) -> np.ndarray:
        available = self._counts.copy()
        for length, count in reserved.items():
            available[length] -= count
        return available[: max_length + 1]

    def _index(self, length: int, sign: int) -> None:
        size = len(self._counts)
        for k in range(_MAX_COMPLEMENT, 0, -1):
            for power in range(1, min(k, (size - 1) // length) + 1):
                coefficients = self._ways[k - power, : size - power * length]
                self._ways[k, power * length :] += (
                    comb(k, power) * sign**power * coefficients
                )


def _fill_sequence(
    inventory: _PieceInventory, first_length: int, capacity: int, max_pieces: int
) -> Counter | None:
    """Find an exact fit that starts with a piece of `first_length`, or return None.

    If the gap is too large for any three pieces, it is first reduced using the longest pieces that
    fit. The remainder is filled with at most `max_pieces` pieces.
    """
    pieces, gap = Counter([first_length]), capacity - first_length
    while (length := inventory.longest(gap, pieces)) and gap > _MAX_COMPLEMENT * length:
        n_required = (gap - 1) // length + 1 - _MAX_COMPLEMENT
        count = min(n_required, inventory.count(length) - pieces[length])
        pieces[length] += count
        gap -= count * length
    complements = (inventory.complement(gap, n, pieces) for n in range(max_pieces + 1))
    return next(filter(None, complements), None)
