"""Outlier trimming against a saved cluster model.

Every point goes to its nearest model centre; each cluster then loses its
``quota`` farthest points, quota being a fraction of the cluster's saved size
(rounded down, computed in double precision).  The removal order is distance
descending, then the features descending, then sample, so the cut is exact
and repeatable.  Positions are computed by a distributed sort (see
``ranking.number_rows``): a cluster holding most of the points is still
spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocyte.operators import clustering, ranking
from geocyte.session import state_root

TRIM_FRACTION = 0.1
_STEPS = 200  # quantiles that are estimated per cluster


def model_quotas(model: DataFrame, fraction: float = TRIM_FRACTION) -> DataFrame:
    """One row per cluster of a saved model: (cluster_id, n, quota, centre)."""
    return model.dropDuplicates(["cluster_id"]).select(
        "cluster_id", "n",
        F.floor(F.col("n") * F.lit(float(fraction))).cast("bigint").alias("quota"),
        "centre")


def attach_trim_quota(points: DataFrame, markers: Sequence[str], model: DataFrame,
                      fraction: float = TRIM_FRACTION) -> DataFrame:
    """Points with their nearest model cluster, distance and that cluster's quota.

    ``points`` has sample and the marker columns; the result has sample,
    features, cluster_id, dist and quota.  The model has k rows, so centres and
    quotas travel as literals: no join.
    """
    quotas = model_quotas(model, fraction).collect()
    centres = {int(r["cluster_id"]): [float(v) for v in r["centre"]] for r in quotas}
    quota_of = {int(r["cluster_id"]): int(r["quota"]) for r in quotas}
    feats = clustering.feature_columns(markers)
    assigned = clustering.assign(points.select("sample", *markers), markers, centres)
    quota = F.lit(None).cast("bigint")
    for cid in sorted(quota_of):
        quota = F.when(F.col("cluster_id") == cid, F.lit(quota_of[cid])).otherwise(quota)
    return assigned.select(
        "sample", F.array(*feats).alias("features"), "cluster_id", "dist", quota.alias("quota"))


def _bands(keyed: DataFrame) -> dict[int, tuple[float, float, int]]:
    """Per cluster (low, high, above): key values around its cut, and how many rows lie above high.

    Every row above ``high`` is removed and every row below ``low`` is kept, so
    only the rows between need an order.  The values are approximate quantiles a
    margin to either side of the cut, checked by exact counts; where a check
    fails the band is open on that side.
    """
    stats = keyed.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("quota").alias("quota"),
        F.percentile_approx("_dkey", [i / _STEPS for i in range(_STEPS + 1)], 10000).alias("t")).collect()
    if not stats:
        return {}
    quota = {int(r["cluster_id"]): (int(r["n"]), int(r["quota"] or 0)) for r in stats}
    edges = {}
    for r in stats:
        n, q = quota[int(r["cluster_id"])]
        margin = 0.005 * n + 100
        steps = math.floor((1 - (q + margin) / n) * _STEPS), math.ceil((1 - (q - margin) / n) * _STEPS)
        edges[int(r["cluster_id"])] = tuple(float(r["t"][min(_STEPS, max(0, i))]) for i in steps)
    low, high = (_per_cluster({cid: pair[i] for cid, pair in edges.items()}) for i in (0, 1))
    counts = {int(r["cluster_id"]): r for r in keyed.groupBy("cluster_id").agg(
        F.count_if(F.col("_dkey") >= low).alias("from_low"), F.count_if(F.col("_dkey") > high).alias("above")).collect()}
    bands = {}
    for cid, (_, q) in quota.items():
        from_low, above = int(counts[cid]["from_low"]), int(counts[cid]["above"])
        safe = above <= q
        bands[cid] = (edges[cid][0] if from_low >= q else float("-inf"),
                      edges[cid][1] if safe else float("inf"), above if safe else 0)
    return bands


def _per_cluster(values: dict[int, float]) -> Column:
    out = F.lit(None).cast("double")
    for cid, value in values.items():
        out = F.when(F.col("cluster_id") == cid, F.lit(float(value))).otherwise(out)
    return out


def _keyed(with_quota: DataFrame, d: int, first_cluster_by_feature: bool) -> tuple[DataFrame, list[Column]]:
    """The points with the key that orders removal, and the whole order.

    They are written once to the checkpoint folder, so that every later step reads
    assigned points instead of working out all distances again.

    With ``first_cluster_by_feature`` cluster 1 is ordered by its features only,
    reproducing results made that way.
    """
    key = F.col("dist")
    if first_cluster_by_feature:
        key = F.when(F.col("cluster_id") == 1, F.col("features")[0]).otherwise(key)
    order = [F.desc("_dkey"), *(F.desc(F.col("features")[i]) for i in range(d)), F.asc("sample")]
    state_root(with_quota.sparkSession)
    return with_quota.withColumn("_dkey", key).checkpoint(eager=True), order


def trim_outliers(with_quota: DataFrame, d: int, first_cluster_by_feature: bool = False) -> DataFrame:
    """The points that survive: position in the removal order beyond the quota.

    Only points near a cluster's cut are sorted.
    """
    keyed, order = _keyed(with_quota, d, first_cluster_by_feature)
    bands = _bands(keyed)
    low, high, above = (_per_cluster({cid: band[i] for cid, band in bands.items()}) for i in range(3))
    columns = ["sample", "features", "cluster_id", "dist"]
    near_cut = keyed.where((F.col("_dkey") >= low) & (F.col("_dkey") <= high))
    ranked = ranking.number_rows(near_cut, order, "pos", group_by=["cluster_id"])
    return keyed.where(F.col("_dkey") < low).select(*columns).unionByName(
        ranked.where(F.col("pos") + above > F.col("quota")).select(*columns))


def trimmed_cells(with_quota: DataFrame, d: int, first_cluster_by_feature: bool = False) -> DataFrame:
    """The removed points with their position, from 1, in the removal order."""
    keyed, order = _keyed(with_quota, d, first_cluster_by_feature)
    low = _per_cluster({cid: band[0] for cid, band in _bands(keyed).items()})
    ranked = ranking.number_rows(keyed.where((F.col("_dkey") >= low) & (F.col("quota") > 0)), order, "pos",
                                 group_by=["cluster_id"])
    return ranked.where(F.col("pos") <= F.col("quota")).select("cluster_id", "pos", "sample", "features", "dist")
