"""Row numbering in a global or per-group order without funnelling rows into one task.

A window without a partition (or partitioned by a key that holds a third of
the rows) sorts everything in one task.  Here the rows are range-partitioned
and sorted by Spark's distributed sort and checkpointed with their ids; each
row's number is its position in its sorted partition plus the count of rows
of its group in earlier partitions.  Only one small table of (partition,
group) counts is combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocyte.session import state_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str,
                group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order within each ``group_by`` group.

    Meant for few groups (none, a handful of shards, k clusters): the
    per-(partition, group) count table is broadcast back.
    """
    group_cols = [F.col(g) for g in group_by]
    # The sorted rows and their ids are written once to the checkpoint folder:
    # the per-partition counts and the rows must see the very same partitions,
    # which a recomputation (another plan, a lost executor) does not promise.
    state_root(df.sparkSession)
    ordered = (
        df.orderBy(*group_cols, *order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    blocks = ordered.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = ordered.join(
        F.broadcast(blocks.select("_part", *group_by, "_before", "_first")),
        ["_part", *group_by])
    return joined.withColumn(
        name, F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1)
    ).drop("_mid", "_part", "_local", "_before", "_first")


def top_n_ranked(df: DataFrame, order_by: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1.

    Spark keeps only the best ``n`` rows of each partition before combining,
    so only n rows per task ever move; the numbering window sees n rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
