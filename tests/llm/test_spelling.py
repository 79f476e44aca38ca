"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from geocyte.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def _variants(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def _rows(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n bigint")


def test_variants_match_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    counts = {"".join(rng.choice("aabéÿ") for _ in range(rng.randrange(6, 9))): 5 ** rng.randrange(1, 7) + rng.randrange(3) for _ in range(500)}
    counts |= {"aaaaaa": 7, "aaaaaaa": 7, "b" * 3000: 5, "b" * 2999 + "c": 100, "×÷×÷×÷": 5}
    want = _variants(counts)
    assert any(form and root != form for _, form, root, *_ in want)
    assert {tuple(r) for r in spelling.spelling_variants(_rows(spark, counts)).collect()} == want
    # With filters of one block per length, most hits are false.
    monkeypatch.setattr(spelling.LengthFilters.__init__, "__defaults__", (32, 0))
    assert {tuple(r) for r in spelling.spelling_variants(_rows(spark, counts)).collect()} == want


def test_edits_have_the_hashes_of_their_words():
    words = ["banana", "aabbéz"]
    (_, codes), = spelling.by_length(words)
    got = Counter((row, h) for _, rows, hashes in spelling.edit_hashes(codes) for row, h in zip(rows.tolist(), hashes.tolist(), strict=True))
    assert max(got.values()) == 1
    letters = [chr(c) for c in spelling.LETTERS]
    want = set()
    for row, word in enumerate(words):
        made = {word[:i] + word[i + 1:] for i in range(6)} | {
            word[:i] + c + word[i + 1:] for i in range(6) for c in letters if c > word[i]}
        for _, other in spelling.by_length(sorted(made)):
            want |= {(row, h) for h in spelling.word_hashes(other).tolist()}
    assert set(got) == want


def test_filters_hold_their_words():
    filters = spelling.LengthFilters({6: 1000})
    hashes = np.random.default_rng(1).integers(0, 2**63, 21_000, dtype=np.uint64) * np.uint64(2)
    block, bits = filters.places(6, hashes[:1000])
    np.bitwise_or.at(filters.blocks, block, bits)
    assert filters.may_hold(6, hashes[:1000]).all() and filters.may_hold(6, hashes[1000:]).mean() < 0.02
    assert not filters.may_hold(7, hashes).any()


def test_odd_words(spark):
    schema = "word string, n bigint"
    assert spelling.spelling_variants(spark.createDataFrame([], schema)).collect() == []
    assert [tuple(r) for r in spelling.spelling_variants(spark.createDataFrame([(None, 3), ("single", 5)], schema)).collect()] == [
        ("single", None, "single", 5, 0, None)]
    assert spelling.count_words(spark.createDataFrame([(None,)], "text string")).collect() == []
