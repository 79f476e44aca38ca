"""Distributed row numbering equals a plain window, including ties and a hot group."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from geocyte.operators.ranking import number_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep every shuffle partition, as on large data, so rows span many sorted partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_number_rows_matches_window(spark):
    rng = random.Random(7)
    # Group 0 holds about a third of the rows; values repeat so ties occur.
    rows = [(0 if rng.random() < 0.34 else rng.randint(1, 5), rng.randint(0, 50), f"s{rng.randint(0, 9)}")
            for _ in range(20000)]
    df = spark.createDataFrame(rows, "g int, v int, s string").repartition(9)
    order = [F.desc("v"), F.asc("s")]
    got = number_rows(df, order, "pos", group_by=["g"])
    # With ties on (v, s) any order among equal rows is right: compare the
    # multiset of (g, pos, v, s) as sorted keys per position.
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    def key(r):
        return (r["g"], r["pos"], r["v"], r["s"])
    assert sorted(map(key, got.collect())) == sorted(map(key, expected.collect()))


def test_global_numbering_is_contiguous(spark):
    df = spark.createDataFrame([(i % 97, i) for i in range(3000)], "a int, b int").repartition(5)
    got = number_rows(df, [F.asc("a"), F.asc("b")], "rank").collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 3001))
    by_rank = sorted(got, key=lambda r: r["rank"])
    assert [(r["a"], r["b"]) for r in by_rank] == sorted((r["a"], r["b"]) for r in got)
