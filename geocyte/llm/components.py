"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocyte.session import state_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node but the roots; root is the component's smallest node.

    ``edges`` has the integer columns ``a`` and ``b``, in either direction, with
    repeats or loops allowed.  Each round hangs a node's larger neighbours, then
    its smaller ones, on the smallest of them, so the components turn into stars
    in a logarithmic number of rounds.  The edge set never grows, and each round
    is written to the checkpoint folder, so a lost executor costs one round.
    """
    state_root(edges.sparkSession)

    def lowest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.min("b").alias("low"))

    def save(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = rows.distinct().checkpoint(eager=True)
        return rows, tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars, now = save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        smaller = larger.join(lowest(larger), "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        before = now
        stars, now = save(smaller)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
