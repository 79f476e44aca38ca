"""Bounded-memory estimates with Spark's own sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRACKED = 1_000_000


def frequent_keys(df: DataFrame, key: str, eps: float) -> DataFrame:
    """(key, n_est) of frequent values of a string column: true <= n_est <= true + eps * rows.

    Every value with more than 2 * eps * rows is there.  A frequent-items sketch
    that tracks m values is off by at most 3.5 / m of all rows; the sketch's size
    is set from that.
    """
    tracked = min(MAX_TRACKED, math.ceil(3.5 / eps))
    top = df.agg(F.expr(f"approx_top_k(`{key}`, {tracked}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias(key), F.col("t.count").cast("bigint").alias("n_est"))


def distinct_count_estimate(df: DataFrame, group: str, value: Column) -> DataFrame:
    """(group, n_distinct_est) from one HyperLogLog sketch per group, off by about 1% at most."""
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(value), F.lit(14))).alias("n_distinct_est"))
