"""Packing: every piece has one place, sequences are full, and the ids are the library's."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from geocyte.llm.packing_plan import placements, plan_sequences


def _sequences(counts, capacity):
    """Check that a plan places every piece once and without gaps; returns the number of sequences."""
    found, seen = {}, set()
    for length, rank, sequence, offset in placements(plan_sequences(counts, capacity)):
        found.setdefault(sequence, []).append((offset, length))
        seen.add((length, rank))
    assert seen == {(length, i) for length, n in counts.items() for i in range(n)}
    for pieces in found.values():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == list(ends[:-1]) and ends[-1] <= capacity
    return len(found)


def test_plans_are_whole():
    rng = random.Random(1)
    assert plan_sequences({}, 2048) == []
    for _ in range(100):
        capacity = rng.randrange(1, 60)
        _sequences({rng.randrange(1, capacity + 1): rng.randrange(1, 9) for _ in range(12)}, capacity)


@pytest.mark.parametrize(("draw", "waste"), [
    (lambda rng: min(2048, int(rng.exponential(600)) + 1), 0.002), (lambda rng: int(rng.integers(1, 2049)), 0.02),
    (lambda rng: int(rng.integers(650, 683)), 0.04)])
def test_sequences_are_nearly_full(draw, waste):
    rng, counts = np.random.default_rng(2), {}
    for _ in range(20_000):
        length = draw(rng)
        counts[length] = counts.get(length, 0) + 1
    least = sum(length * n for length, n in counts.items()) / 2048
    assert _sequences(counts, 2048) <= least * (1 + waste) + 1
