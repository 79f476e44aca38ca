"""Plan how pieces of documents fill sequences of fixed length, from counts by length alone.

The plan follows the linear grouping scheme for bin packing.  Lengths above a
small share of a sequence are split into groups of equal cardinality and rounded
up to the longest of their group.  A linear program over the few rounded sizes
finds the configurations (how many of each size share a sequence) that need the
fewest sequences.  Actual lengths then take the places, which leaves them some
room, and everything that is left is put, longest first, where it fits best.
The places are filled in two ways, and the plan with fewer sequences is kept.

Lengths are whole numbers of at most the sequence's, so counts and plan have a
fixed size however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

GROUPS = 100
SMALL_SHARE = 0.3  # lengths up to this share of a sequence are left for the gaps
_LEAST_GAIN = 1e-7


class Placement(NamedTuple):
    """Pieces ``first_rank`` onwards of one length fill ``sequences`` sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    offset: int
    per_sequence: int


def equal_groups(counts: dict[int, int], groups: int) -> list[list[int]]:
    """Lengths in ascending order, in at most ``groups`` runs that hold about equally many pieces."""
    total, before, out = sum(counts.values()), 0, {}
    for length in sorted(counts):
        out.setdefault((before + (counts[length] - 1) // 2) * groups // total, []).append(length)
        before += counts[length]
    return list(out.values())


def _best_configuration(sizes: list[int], values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size fill one sequence at the highest summed value (an unbounded knapsack)."""
    best, bundles = np.zeros(capacity + 1), []
    for i, size in enumerate(sizes):
        many = 1
        while values[i] > 0 and many * size <= capacity:
            taken = best[:-many * size] + many * values[i]
            better = np.zeros(capacity + 1, dtype=bool)
            better[many * size:] = taken > best[many * size:] + 1e-12
            best = np.where(better, np.concatenate((np.zeros(many * size), taken)), best)
            bundles.append((i, many, better))
            many *= 2
    counts, room = np.zeros(len(sizes)), capacity
    for i, many, better in reversed(bundles):
        if better[room]:
            counts[i] += many
            room -= many * sizes[i]
    return counts


def configurations(sizes: list[int], wanted: list[int], capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, so that all wanted sizes take the fewest sequences.

    Solves the linear program by column generation: a configuration enters while
    its sizes are worth more than one sequence at the current prices.
    """
    n = len(sizes)
    columns = np.diag([float(capacity // size) for size in sizes])
    inverse = np.diag(1 / np.diag(columns))
    used = inverse @ np.array(wanted, dtype=float)
    for _ in range(50 * n):
        prices = inverse.sum(axis=0)
        new = _best_configuration(sizes, prices, capacity)
        if prices @ new <= 1 + _LEAST_GAIN:
            break
        change = inverse @ new
        steps = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(steps))
        step = max(0.0, steps[out])
        used = used - step * change
        used[out] = step
        columns[:, out] = new
        pivot = inverse[out] / change[out]
        inverse = inverse - np.outer(change, pivot)
        inverse[out] = pivot
    return [(columns[:, i].astype(int), float(used[i])) for i in range(n)]


class _Sequences:
    """Runs of equally filled sequences, found by the room they have left."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = dict(counts), capacity
        self.plan: list[Placement] = []
        self._rank = dict.fromkeys(counts, 0)
        self._rooms: list[tuple[int, int, int]] = []  # room, first sequence, how many
        self._next = 0

    def open(self, many: int) -> tuple[int, int, int]:
        self._next += many
        return self.capacity, self._next - many, many

    def keep(self, run: tuple[int, int, int]) -> None:
        if run[0] and run[2]:
            insort(self._rooms, run)

    def put(self, length: int, per: int, run: tuple[int, int, int]) -> tuple[int, int, int]:
        """Put ``per`` pieces of a length into every sequence of a run."""
        room, first, many = run
        self.plan.append(Placement(length, self._rank[length], first, many, self.capacity - room, per))
        self._rank[length] += per * many
        self.left[length] -= per * many
        return room - per * length, first, many

    def substitute(self, places: list[list[int]], many: int, use_room: bool) -> None:
        """Open ``many`` sequences and fill each place with actual lengths of its group, the longest first.

        With ``use_room`` the last place takes the longest length of all that fits the room left by rounding.
        """
        runs = [self.open(many)]
        for i, group in enumerate(places, 1):
            filled = []
            for run in runs:
                while run[2]:
                    fitting = range(run[0], 0, -1) if use_room and i == len(places) else reversed(group)
                    length = next((x for x in fitting if self.left.get(x)), None)
                    if length is None:  # fewer pieces than places
                        filled.append(run)
                        break
                    some = min(run[2], self.left[length])
                    filled.append(self.put(length, 1, (run[0], run[1], some)))
                    run = (run[0], run[1] + some, run[2] - some)
            runs = filled
        for run in runs:
            self.keep(run)

    def best_fit(self, length: int) -> None:
        """Put all pieces left of a length where the least room remains."""
        while self.left[length]:
            at = bisect_left(self._rooms, (length, -1, -1))
            per = self.capacity // length
            run = self._rooms.pop(at) if at < len(self._rooms) else self.open(max(1, self.left[length] // per))
            per = min(run[0] // length, self.left[length])
            some = min(run[2], self.left[length] // per)
            self.keep((run[0], run[1] + some, run[2] - some))
            self.keep(self.put(length, per, (run[0], run[1], some)))


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Placement]:
    """Where all pieces go, given how many there are of each length (1 to ``capacity``).

    Sequences are numbered from 0, and every piece of a length has one place.
    """
    return min((_plan(counts, capacity, groups, use_room) for use_room in (True, False)),
               key=lambda plan: max((p.first_sequence + p.sequences for p in plan), default=0))


def _plan(counts: dict[int, int], capacity: int, groups: int, use_room: bool) -> list[Placement]:
    sequences = _Sequences(counts, capacity)
    large = {length: n for length, n in counts.items() if length > capacity * SMALL_SHARE}
    while large:
        grouped = equal_groups(large, groups)
        found = configurations([g[-1] for g in grouped], [sum(large[x] for x in g) for g in grouped], capacity)
        for configuration, used in found:
            if used >= 1 - 1e-6:
                places = [g for g, n in zip(grouped, configuration, strict=True) for _ in range(n)]
                sequences.substitute(places, int(used + 1e-6), use_room)
        before, large = large, {length: sequences.left[length] for length in large if sequences.left[length]}
        if large == before:  # less than one sequence of every configuration
            break
    for length in sorted(counts, reverse=True):
        sequences.best_fit(length)
    return sequences.plan


def placements(plan: list[Placement]) -> Iterator[tuple[int, int, int, int]]:
    """(length, rank, sequence, offset) of every piece of a plan, one by one."""
    for length, rank, first, many, offset, per in plan:
        for i in range(many * per):
            yield length, rank + i, first + i // per, offset + i % per * length
