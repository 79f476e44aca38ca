"""K-means (Lloyd's algorithm) over DataFrames of cells.

Points stay on the executors, cached once.  Each step is one scan: every point
is assigned to its nearest centre by a projection with the centres as
literals, and a grouped sum gives the new means (partial sums per task, so
a cluster holding a third of the points costs no more than any other).  The
driver sees k rows per model per step.  Several models (different k or
starting centres) can share the cached points and each step's job.

Stopping rule: a step moves centres C to the means M; ``shift`` is the sum
over clusters of |C - M|.  When shift < tol the run stops and sizes are the
counts against C; otherwise C becomes M, and after ``max_iter`` steps sizes
are counted against the final C.  A cluster with no points keeps its centre.
After every step the centres are saved, so a stopped run resumes where it was;
a finished run starts afresh the next time.
"""

from __future__ import annotations

import json
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocyte.functions.vectors import euclidean, with_nearest
from geocyte.sources import files

Centres = dict[int, list[float]]

MAX_ITER = 10
TOL = 1e-4


@dataclass
class KMeansRun:
    """Outcome of one k-means run."""

    centres: Centres                 # final means M, by cluster id
    sized_against: Centres           # centres the sizes were counted against
    sizes: dict[int, int]            # points nearest to sized_against (0 allowed)
    steps: int                       # steps run
    trace: list[tuple[int, float, float]] = field(default_factory=list)  # (step, shift, sse)

    def model_rows(self) -> list[tuple[int, int, list[float]]]:
        """(cluster_id, n, centre) for clusters with points, in id order."""
        return [(cid, self.sizes[cid], self.centres[cid])
                for cid in sorted(self.centres) if self.sizes.get(cid, 0) > 0]


def feature_columns(markers: Sequence[str]) -> list[F.Column]:
    """The markers as doubles; one that could not be read (NaN) is an error."""
    unreadable = F.raise_error(F.lit("a selected marker is not a number")).cast("double")
    return [F.when(F.isnan(F.col(m)), unreadable).otherwise(F.col(m).cast("double")) for m in markers]


def prepare_points(points: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Project points to their features, spread them over the cluster and cache them.

    A scan of few large files can arrive in very few partitions; the features
    are dealt out evenly once, before caching, so every step uses every core.
    """
    spark = points.sparkSession
    projected = points.select(*[c.alias(f"_f{i}") for i, c in enumerate(feature_columns(markers))])
    return projected.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))).persist(StorageLevel.MEMORY_AND_DISK)


def assignment_sums(points: DataFrame, d: int, models: Sequence[Centres]) -> DataFrame:
    """Per model (m, its place in ``models``) and cluster: count, feature sums and summed squared distance.

    Every model has a small aggregation of its own: generated code for all
    models at once is too long for the JVM to compile, and then runs many times slower.
    """
    names = [f"_f{i}" for i in range(d)]
    return reduce(DataFrame.unionAll, [
        with_nearest(points.select(*names), names, list(centres.items()), "a")
        .groupBy(F.lit(m).alias("m"), F.col("a.cluster_id").alias("cluster_id"))
        .agg(F.count(F.lit(1)).alias("n"),
             *[F.sum(f).alias(f"s{i}") for i, f in enumerate(names)],
             F.sum(F.col("a.dist") * F.col("a.dist")).alias("sse"))
        for m, centres in enumerate(models)])


def _assignment_stats(points: DataFrame, d: int, models: Mapping[Hashable, Centres]) -> dict:
    """One job: per (model, cluster) count, feature sums and summed squared distance."""
    keys = list(models)
    stats = assignment_sums(points, d, list(models.values())).collect()
    out: dict = {key: {} for key in keys}
    for row in stats:
        out[keys[row["m"]]][row["cluster_id"]] = (
            int(row["n"]), [float(row[f"s{i}"]) for i in range(d)], float(row["sse"]))
    return out


_STATE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("before", T.ArrayType(T.DoubleType())),
    T.StructField("after", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
    T.StructField("shift", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
])


def _load_state(spark: SparkSession, state_dir: str | None) -> dict[str, dict[int, list]]:
    """Saved steps by model: {model: {step: [rows]}}; each step is one small JSON file."""
    if not state_dir:
        return {}
    saved: dict[str, dict[int, list]] = {}
    for name in files.list_names(spark, f"{state_dir}/steps"):
        if not (name.startswith("step-") and name.endswith(".json")):
            continue
        for r in json.loads(files.read_text(spark, f"{state_dir}/steps/{name}")):
            saved.setdefault(r["model"], {}).setdefault(int(r["step"]), []).append(r)
    return saved


def _save_step(spark: SparkSession, state_dir: str | None, rows: list[tuple]) -> None:
    """Write one step's rows for all models as one JSON file, atomically."""
    if not state_dir or not rows:
        return
    fields = _STATE_SCHEMA.names
    payload = json.dumps([dict(zip(fields, r)) for r in rows])
    files.write_text(spark, f"{state_dir}/steps/step-{rows[0][1]:05d}.json", payload)


@dataclass
class _Model:
    centres: Centres
    trace: list = field(default_factory=list)
    steps: int = 0
    done: bool = False
    sized_against: Centres | None = None
    sizes: dict[int, int] | None = None


def _replay(model: _Model, saved_steps: dict[int, list], max_iter: int, tol: float) -> None:
    """Bring a model to the last fully saved step of a stopped run."""
    for step in sorted(saved_steps):
        if model.done or step != model.steps + 1 or step > max_iter:
            break
        rows = saved_steps[step]
        if {r["cluster_id"] for r in rows} != set(model.centres):
            break
        shift = rows[0]["shift"]
        model.trace.append((step, shift, rows[0]["sse"]))
        model.steps = step
        before = {r["cluster_id"]: list(r["before"]) for r in rows}
        after = {r["cluster_id"]: list(r["after"]) for r in rows}
        if shift < tol:
            model.done = True
            model.sized_against = before
            model.sizes = {r["cluster_id"]: int(r["n"]) for r in rows}
            model.centres = after
        else:
            model.centres = after


def lloyd_many(points: DataFrame, d: int, starts: Mapping[str, Centres],
               max_iter: int = MAX_ITER, tol: float = TOL,
               state_dir: str | None = None) -> dict[str, KMeansRun]:
    """Run several k-means models over the same prepared points, one job per step for all.

    ``points`` comes from ``prepare_points`` (columns _f0.._f{d-1}).
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    spark = points.sparkSession
    models = {}
    for key, centres in starts.items():
        if not centres:
            raise ValueError(f"model {key!r} has no centres")
        models[key] = _Model(centres={int(c): [float(v) for v in x] for c, x in centres.items()})
    if state_dir:
        state_dir = files.open_attempt(spark, state_dir)
    saved = _load_state(spark, state_dir)
    for key, model in models.items():
        _replay(model, saved.get(key, {}), max_iter, tol)

    while True:
        active = {k: m for k, m in models.items() if not m.done and m.steps < max_iter}
        if not active:
            break
        stats = _assignment_stats(points, d, {k: m.centres for k, m in active.items()})
        to_save = []
        for key, model in active.items():
            step = model.steps + 1
            got = stats[key]
            means: Centres = {}
            for cid, c in model.centres.items():
                if cid in got and got[cid][0] > 0:
                    n, sums, _ = got[cid]
                    means[cid] = [s / n for s in sums]
                else:
                    means[cid] = list(c)
            shift = 0.0
            for cid in sorted(model.centres):
                shift = shift + euclidean(model.centres[cid], means[cid])
            sse = 0.0
            for cid in sorted(got):
                sse = sse + got[cid][2]
            model.trace.append((step, shift, sse))
            model.steps = step
            for cid in sorted(model.centres):
                to_save.append((str(key), step, cid, model.centres[cid], means[cid],
                                got.get(cid, (0,))[0], shift, sse))
            if shift < tol:
                model.done = True
                model.sized_against = model.centres
                model.sizes = {cid: got.get(cid, (0,))[0] for cid in model.centres}
            model.centres = means
        _save_step(spark, state_dir, to_save)

    pending = {k: m for k, m in models.items() if not m.done}
    if pending:
        stats = _assignment_stats(points, d, {k: m.centres for k, m in pending.items()})
        for key, model in pending.items():
            model.sized_against = model.centres
            model.sizes = {cid: stats[key].get(cid, (0,))[0] for cid in model.centres}
    if state_dir:
        files.close_attempt(spark, state_dir)
    return {
        key: KMeansRun(centres=m.centres, sized_against=m.sized_against, sizes=m.sizes,
                       steps=m.steps, trace=m.trace)
        for key, m in models.items()
    }


def lloyd(points: DataFrame, d: int, start: Centres, max_iter: int = MAX_ITER,
          tol: float = TOL, state_dir: str | None = None) -> KMeansRun:
    """Run one k-means model over prepared points."""
    return lloyd_many(points, d, {"model": start}, max_iter, tol, state_dir)["model"]


def kmeans(points: DataFrame, markers: Sequence[str], start: Centres,
           max_iter: int = MAX_ITER, tol: float = TOL, state_dir: str | None = None) -> KMeansRun:
    """Cluster the rows of ``points`` on ``markers`` from the given starting centres."""
    prepared = prepare_points(points, markers)
    try:
        return lloyd(prepared, len(markers), start, max_iter, tol, state_dir)
    finally:
        prepared.unpersist()


def model_frame(spark: SparkSession, run: KMeansRun, markers: Sequence[str] | None = None) -> DataFrame:
    """The model as rows: (cluster_id, n, centre) or, with markers, one column per marker."""
    rows = run.model_rows()
    if markers is None:
        schema = "cluster_id int, n bigint, centre array<double>"
        return spark.createDataFrame([(c, n, x) for c, n, x in rows], schema)
    schema = ", ".join(["cluster_id int", "n bigint"] + [f"{m} double" for m in markers])
    return spark.createDataFrame([(c, n, *x) for c, n, x in rows], schema)


def assign(points: DataFrame, markers: Sequence[str], centres: Centres) -> DataFrame:
    """Add cluster_id and dist: the nearest centre on ``markers`` (as doubles), ties to the lowest id."""
    names = [f"_x{i}" for i in range(len(markers))]
    staged = points.select("*", *[F.col(m).cast("double").alias(n) for m, n in zip(markers, names)])
    near = with_nearest(staged, names, list(centres.items()), "_near")
    return near.select(*[F.col(c) for c in points.columns],
                       F.col("_near.cluster_id").alias("cluster_id"), F.col("_near.dist").alias("dist"))


def collect_centre_set(centre_rows: DataFrame) -> tuple[list[str], Centres]:
    """(markers, centres) of one start-centre set (k rows, read once); copies count once."""
    rows = centre_rows.select("markers", "cluster_id", "centre").collect()
    if not rows:
        raise ValueError("no such start centre set")
    centres = {int(r["cluster_id"]): [float(v) for v in r["centre"]] for r in rows}
    return list(rows[0]["markers"]), centres


def collect_centres(centre_rows: DataFrame, id_col: str = "cluster_id",
                    centre_col: str = "centre") -> Centres:
    """Small centre tables (k rows) to a dict; copies of a row count once."""
    out: Centres = {}
    for r in centre_rows.select(id_col, centre_col).dropDuplicates([id_col]).collect():
        out[int(r[id_col])] = [float(v) for v in r[centre_col]]
    return out


def sample_centres(points: DataFrame, markers: Sequence[str], k: int, seed: int = 0) -> Centres:
    """k distinct point vectors drawn at random, repeatably for a seed.

    Each distinct vector gets a seeded 64-bit hash; the k smallest hashes
    win.  Hashes are uniform, so keeping only those below a threshold that
    should admit a few times k distinct vectors leaves a handful of rows to
    de-duplicate and order; if fewer than k survive (many repeated vectors),
    the threshold widens and the filter runs again.  Raises if the points
    hold fewer than k distinct vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    feats = feature_columns(markers)
    hashed = points.select(
        F.xxhash64(F.lit(int(seed)), *feats).alias("h"), F.array(*feats).alias("centre"))
    rows = hashed.count()
    share = min(1.0, 8.0 * k / max(rows, 1))
    while True:
        limit = min(2 ** 63 - 1, int(-(2 ** 63) + share * 2 ** 64))
        below = hashed.where(F.col("h") <= F.lit(limit)) if share < 1.0 else hashed
        picked = below.dropDuplicates(["h", "centre"]).orderBy("h", "centre").limit(k).collect()
        if len(picked) == k or share >= 1.0:
            break
        share = min(1.0, share * 8)
    if len(picked) < k:
        raise ValueError(f"only {len(picked)} distinct points, fewer than k = {k}")
    return {i + 1: [float(v) for v in r["centre"]] for i, r in enumerate(picked)}
