"""K-means run separately within every group (e.g. per sample), all groups at once.

Instead of one driver loop per group, every step handles all groups that are
still moving: the current centres are a table of (group, cluster) rows; each
point meets its group's centres through a join, picks the nearest, and a
grouped sum per (group, cluster) yields the new means.  A group stops on its
own when its summed centre movement falls below ``tol``.  Each step's
centres and finished groups are written to the state folder, which both cuts
the lineage and lets a stopped run resume.
"""

from __future__ import annotations

from collections.abc import Sequence
import json
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocyte.functions.vectors import with_nearest
from geocyte.operators.clustering import MAX_ITER, TOL, Centres
from geocyte.operators.joins import fits_broadcast, join_dimension
from geocyte.session import state_root
from geocyte.sources import files


def _coordinates(ids: Sequence[int], d: int) -> list[tuple[int, list[str]]]:
    """Names of the columns that hold a group's centres, by cluster id."""
    return [(cid, [f"_c{cid}_{i}" for i in range(d)]) for cid in ids]


def _per_group(centres: DataFrame, group: str, ids: Sequence[int], d: int) -> DataFrame:
    """One row per group, with every coordinate of its centres as a column."""
    by_id = centres.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("cluster_id", "c"))).alias("cs"))
    return by_id.select(group, *[F.col("cs")[cid][i].alias(name)
                                 for cid, names in _coordinates(ids, d) for i, name in enumerate(names)])


def _stats(points: DataFrame, centres: DataFrame, group: str, ids: Sequence[int], d: int, small: bool) -> DataFrame:
    """Per (group, cluster): points nearest to the cluster's centre and their feature sums.

    Centres are plain columns, so that finding the nearest one is compiled code.
    The few resulting rows are checkpointed: a step reads them twice, and the
    points are to be scanned once.
    """
    state_root(points.sparkSession)
    features = [f"_f{i}" for i in range(d)]
    joined = join_dimension(points, _per_group(centres, group, ids, d), group, small=small)
    near = with_nearest(joined, features, _coordinates(ids, d), "a")
    return near.groupBy(group, F.col("a.cluster_id").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]).checkpoint(eager=True)


def kmeans_per_group(points: DataFrame, group: str, markers: Sequence[str], start: Centres,
                     max_iter: int = MAX_ITER, tol: float = TOL, state_dir: str | None = None) -> DataFrame:
    """Rows (group, cluster_id, n, one column per marker) of each group's k-means result.

    Every group starts from the same centres and follows the rules of
    ``clustering.lloyd_many``; clusters without points in the final size count
    are left out.  ``state_dir`` is required: it holds each step's centres.
    """
    if not state_dir:
        raise ValueError("kmeans_per_group needs a state folder")
    spark = points.sparkSession
    state_dir = files.open_attempt(spark, state_dir)
    d = len(markers)
    pts = points.select(group, *[F.col(m).cast("double").alias(f"_f{i}") for i, m in enumerate(markers)])
    pts = pts.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)

    start_rows = F.array(*[F.struct(F.lit(int(cid)).alias("cluster_id"),
                                    F.array(*[F.lit(float(v)) for v in c]).alias("c"))
                           for cid, c in sorted(start.items())])
    def step_rows(n: int) -> DataFrame:
        return spark.read.parquet(f"{state_dir}/steps/step={n}")

    # A step counts once its commit marker exists; a step cut short is redone.
    committed = sorted(int(name[5:-5]) for name in files.list_names(spark, f"{state_dir}/commits")
                       if name.startswith("step-") and name.endswith(".json"))
    committed = [n for n in committed if n <= max_iter]
    step, centres = 0, None
    if committed:
        step = committed[-1]
        centres = step_rows(step).where(F.col("status") == "active").select(group, "cluster_id", "c")
    if centres is None:
        centres = pts.select(group).distinct().select(group, F.explode(start_rows).alias("x")).select(
            group, "x.cluster_id", "x.c")

    # Later centre tables only lose groups, so one size check covers every step.
    ids = sorted(start)
    small = fits_broadcast(_per_group(centres, group, ids, d))
    while step < max_iter and centres.limit(1).count() > 0:
        step += 1
        stats = _stats(pts, centres, group, ids, d, small)
        moved = (
            centres.join(stats, [group, "cluster_id"], "left")
            .select(group, "cluster_id", F.col("c").alias("before"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.when(F.col("n").isNull() | (F.col("n") == 0), F.col("c"))
                    .otherwise(F.array(*[F.col(f"s{i}") / F.col("n") for i in range(d)])).alias("after"))
        )
        move = F.sqrt(reduce(lambda a, b: a + b, [
            (F.col("before")[i] - F.col("after")[i]) * (F.col("before")[i] - F.col("after")[i])
            for i in range(d)]))
        shifts = moved.groupBy(group).agg(F.aggregate(
            F.array_sort(F.collect_list(F.struct("cluster_id", move.alias("m")))),
            F.lit(0.0), lambda acc, x: acc + x["m"]).alias("shift"))
        marked = moved.join(shifts, group)
        stopped = F.col("shift") < F.lit(tol)
        out = marked.select(
            group, "cluster_id", "n",
            F.col("after").alias("c"),
            F.when(stopped, F.lit("done")).otherwise(F.lit("active")).alias("status"))
        out.write.mode("overwrite").parquet(f"{state_dir}/steps/step={step}")
        files.write_text(spark, f"{state_dir}/commits/step-{step}.json", json.dumps({"step": step}))
        centres = step_rows(step).where(F.col("status") == "active").select(group, "cluster_id", "c")

    done = centres.limit(0).select(group, "cluster_id", F.lit(0).cast("bigint").alias("n"), "c")
    for n in range(1, step + 1):
        done = done.unionByName(
            step_rows(n).where(F.col("status") == "done").select(group, "cluster_id", "n", "c"))
    if centres.limit(1).count() > 0:
        final = _stats(pts, centres, group, ids, d, small).select(group, "cluster_id", "n").join(
            centres, [group, "cluster_id"])
        done = done.unionByName(final.select(group, "cluster_id", "n", "c"))
    result = done.where(F.col("n") > 0).select(
        group, "cluster_id", "n", *[F.col("c")[i].alias(m) for i, m in enumerate(markers)])
    result.write.mode("overwrite").parquet(f"{state_dir}/result")
    pts.unpersist()
    files.close_attempt(spark, state_dir)
    return spark.read.parquet(f"{state_dir}/result")
