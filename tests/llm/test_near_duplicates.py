from __future__ import annotations

import random

from geocyte.llm import near_duplicates as nd
from geocyte.llm.components import connected_components


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    want = _roots({n for link in links for n in link}, links)
    got = connected_components(spark.createDataFrame(links * 2, "a bigint, b bigint")).collect()
    assert {r["node"]: r["root"] for r in got} == {n: r for n, r in want.items() if n != r}


def _shingles(text, size):
    w = text.lower().split()
    return {tuple(w[i: i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_long_words_differ():
    def turns(n):  # the sequence of Thue and Morse, whose halves have equal sums of powers
        return "".join("ab"[bin(i).count("1") % 2] for i in range(n))

    one, other = turns(4096), turns(4096).translate({97: 98, 98: 97})
    assert nd.shingle_set(one.encode(), 5).tolist() != nd.shingle_set(other.encode(), 5).tolist()
    assert nd.shingle_set(one.upper().encode(), 5).tolist() == nd.shingle_set(one.encode(), 5).tolist()
