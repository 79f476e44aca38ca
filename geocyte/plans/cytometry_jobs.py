"""Cytometry jobs over a folder of input tables: ``job(spark, folder) -> DataFrame``.

Inputs are ``measurements`` and ``experiments`` (raw rows), ``start_centres``
(named sets of starting centres with their marker lists) and
``cluster_models`` (saved k-means models with their cluster sizes).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocyte.operators import clustering as cl
from geocyte.operators import cytometry as cy
from geocyte.operators import trimming as tr
from geocyte.operators.sketches import distinct_count_estimate
from geocyte.session import state_path, state_root
from geocyte.sources.files import input_digest
from geocyte.sources.tables import DEFAULT_FEATURES, MARKERS, load
from geocyte.sources.text import read_measurements, write_lines

# Centre sets and models the standard jobs use.
STANDARD_SET = "s3_k4"         # k = 4 on ly6c, cd11b, sca1
TWIN_SET = "s3_k4_twin"        # k = 4 with two identical centres
TRACE_SET = "s3_k6"            # k = 6 on ly6c, cd11b, sca1
ALL_MARKERS_SET = "s14_k6"     # k = 6 on all 14 markers
TRIM_MODEL = "m_k4"
RECLUSTER_MODEL = "mm3_k4"     # of marker_models
LABEL_MODEL = "m_k8"
SMALL_MODEL = "m_small"
SEED = 42


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return cy.valid_measurements(load(spark, folder, "measurements"))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return cy.sample_researchers(load(spark, folder, "experiments"))


def _start(spark: SparkSession, folder: str, set_id: str) -> tuple[list[str], cl.Centres]:
    return cl.collect_centre_set(load(spark, folder, "start_centres").where(F.col("set_id") == set_id))


def _model(spark: SparkSession, folder: str, model_id: str) -> DataFrame:
    return load(spark, folder, "cluster_models").where(F.col("model_id") == model_id)


def _run(spark: SparkSession, folder: str, points: DataFrame, set_id: str, job: str,
         max_iter: int = cl.MAX_ITER, tol: float = cl.TOL) -> tuple[list[str], cl.KMeansRun]:
    markers, start = _start(spark, folder, set_id)
    state = _state(spark, folder, job, sorted(start.items()), markers, max_iter, tol)
    return markers, cl.kmeans(points, markers, start, max_iter, tol, state_dir=state)


def _state(spark: SparkSession, folder: str, job: str, *parameters: object) -> str:
    """Where a job saves its steps: a folder of its own for each content of the tables and each set of parameters."""
    tables = input_digest(load(spark, folder, "measurements"), load(spark, folder, "cluster_models"))
    return state_path(spark, job, folder, tables, *parameters)


# --- intake and validation ---------------------------------------------------------

def valid_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Complete cell rows with both scatter values in range."""
    return _valid(spark, folder)


def measurement_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cell rows (no range filter); unparseable scatter is set aside."""
    return cy.cell_rows(load(spark, folder, "measurements"))


def scatter_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement rows set aside because a scatter value is not an integer, with raw values."""
    return cy.scatter_rejects(load(spark, folder, "measurements"))


def experiment_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Complete experiment rows with their researcher lists."""
    return cy.experiment_rows(load(spark, folder, "experiments"))


def sample_researchers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per researcher credited on an experiment row."""
    return _pairs(spark, folder)


def measurement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement rows per (sample, status): header, short, scatter, range, no_experiment, credited."""
    return cy.measurement_status(load(spark, folder, "measurements"), _pairs(spark, folder))


# --- researcher totals -------------------------------------------------------------

def measurements_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cells per sample."""
    return cy.measurements_per_sample(_valid(spark, folder))


def researcher_sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's valid cell count credited to each researcher named on it."""
    return cy.researcher_sample_counts(cy.measurements_per_sample(_valid(spark, folder)),
                                       _pairs(spark, folder))


def measurements_per_researcher(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cells credited to each researcher."""
    return cy.measurements_per_researcher(researcher_sample_counts(spark, folder))


def rank_researchers(spark: SparkSession, folder: str) -> DataFrame:
    """Researchers ranked by credited valid cells."""
    return cy.rank_researchers(measurements_per_researcher(spark, folder))


def researcher_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """Researcher totals as 'researcher TAB n' lines in rank order."""
    ranked = rank_researchers(spark, folder)
    return ranked.select(F.col("rank").alias("seq"),
                         F.concat_ws("\t", "researcher", F.col("n").cast("string")).alias("line"))


# --- features, assignment and one step ----------------------------------------------

def marker_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid cell's feature vector, on the standard set's markers."""
    markers, _ = _start(spark, folder, STANDARD_SET)
    return _valid(spark, folder).select("sample", F.array(*cl.feature_columns(markers)).alias("features"))


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid cell with its nearest standard starting centre and the distance."""
    markers, centres = _start(spark, folder, STANDARD_SET)
    feats = cl.feature_columns(markers)
    assigned = cl.assign(_valid(spark, folder), markers, centres)
    return assigned.select("sample", F.array(*feats).alias("features"), "cluster_id", "dist")


def _step_stats(spark: SparkSession, folder: str) -> tuple[cl.Centres, DataFrame]:
    markers, centres = _start(spark, folder, STANDARD_SET)
    feats = cl.feature_columns(markers)
    assigned = cl.assign(_valid(spark, folder), markers, centres)
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(feats)])
    return centres, stats


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cells nearest to each standard starting centre (empty clusters omitted)."""
    _, stats = _step_stats(spark, folder)
    return stats.select("cluster_id", "n")


def cluster_means(spark: SparkSession, folder: str) -> DataFrame:
    """One k-means step from the standard centres: new means, empty clusters unchanged."""
    centres, stats = _step_stats(spark, folder)
    d = len(next(iter(centres.values())))
    start = spark.createDataFrame(
        [(cid, c) for cid, c in sorted(centres.items())], "cluster_id int, start array<double>")
    joined = start.join(F.broadcast(stats), "cluster_id", "left")
    return joined.select(
        "cluster_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n").isNull(), F.col("start"))
        .otherwise(F.array(*[F.col(f"m{i}") for i in range(d)])).alias("centre"))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Standard starting centres paired with their cell counts, clusters with cells only."""
    centres, stats = _step_stats(spark, folder)
    start = spark.createDataFrame(
        [(cid, c) for cid, c in sorted(centres.items())], "cluster_id int, centre array<double>")
    return stats.select("cluster_id", "n").join(F.broadcast(start), "cluster_id").select(
        "cluster_id", "n", "centre")


# --- k-means ------------------------------------------------------------------------

def kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """K-means on ly6c, cd11b, sca1 from the standard starting centres."""
    markers, run = _run(spark, folder, _valid(spark, folder), STANDARD_SET, "kmeans")
    return cl.model_frame(spark, run, markers)


def kmeans_nd(spark: SparkSession, folder: str) -> DataFrame:
    """K-means on all 14 markers (k = 6)."""
    _, run = _run(spark, folder, _valid(spark, folder), ALL_MARKERS_SET, "kmeans_nd")
    return cl.model_frame(spark, run)


def kmeans_from_centres(spark: SparkSession, folder: str) -> DataFrame:
    """The loop from a set with two identical centres: means, sizing centres and steps."""
    _, run = _run(spark, folder, _valid(spark, folder), TWIN_SET, "kmeans_from_centres")
    rows = [(cid, run.sizes.get(cid, 0), run.centres[cid], run.sized_against[cid], run.steps)
            for cid in sorted(run.centres)]
    return spark.createDataFrame(
        rows, "cluster_id int, n bigint, centre array<double>, sized_against array<double>, steps int")


def kmeans_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Centre movement and squared error of every step (k = 6)."""
    _, run = _run(spark, folder, _valid(spark, folder), TRACE_SET, "kmeans_trace")
    return spark.createDataFrame(run.trace, "step int, shift double, sse double")


def cluster_model_text(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means model as 'id TAB n TAB ly6c TAB cd11b TAB sca1' lines in id order."""
    model = kmeans(spark, folder)
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in model.columns])
    return model.select(
        F.row_number().over(Window.orderBy("cluster_id")).cast("bigint").alias("seq"), line.alias("line"))


def cluster_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster of the k-means result: points, summed squared distance, largest distance."""
    markers, run = _run(spark, folder, _valid(spark, folder), STANDARD_SET, "kmeans")
    assigned = cl.assign(_valid(spark, folder), markers, run.centres)
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("dist") * F.col("dist")).alias("sse"),
        F.max("dist").alias("max_dist"))


def sample_centres(spark: SparkSession, folder: str, k: int = 4, seed: int = SEED) -> DataFrame:
    """k distinct valid cells drawn at random (seeded) as starting centres."""
    centres = cl.sample_centres(_valid(spark, folder), DEFAULT_FEATURES, k, seed)
    return spark.createDataFrame(sorted(centres.items()), "cluster_id int, centre array<double>")


def kmeans_random_start(spark: SparkSession, folder: str, k: int = 4, seed: int = SEED) -> DataFrame:
    """K-means from k randomly drawn distinct cells."""
    valid = _valid(spark, folder)
    start = cl.sample_centres(valid, DEFAULT_FEATURES, k, seed)
    state = _state(spark, folder, "kmeans_random_start", k, seed)
    run = cl.kmeans(valid, DEFAULT_FEATURES, start, state_dir=state)
    return cl.model_frame(spark, run, DEFAULT_FEATURES)


def kmeans_elbow(spark: SparkSession, folder: str, k_max: int = 10, seed: int = SEED) -> DataFrame:
    """Squared error of k-means for k = 1..k_max from random starts, all k in the same steps.

    sse is the summed squared distance of every point to its final centre.
    """
    points = cl.prepare_points(_valid(spark, folder), DEFAULT_FEATURES)
    try:
        # The k drawn points for each k are the first k of the k_max drawn points.
        drawn = cl.sample_centres(points, points.columns, k_max, seed)
        starts = {str(k): {cid: drawn[cid] for cid in range(1, k + 1)} for k in range(1, k_max + 1)}
        state = _state(spark, folder, "kmeans_elbow", k_max, seed)
        runs = cl.lloyd_many(points, len(DEFAULT_FEATURES), starts, state_dir=state)
        final = cl._assignment_stats(points, len(DEFAULT_FEATURES),
                                     {key: run.centres for key, run in runs.items()})
    finally:
        points.unpersist()
    rows = [(int(key), runs[key].steps, sum(v[2] for v in final[key].values())) for key in starts]
    return spark.createDataFrame(sorted(rows), "k int, steps int, sse double")


def kmeans_on_sample(spark: SparkSession, folder: str, fraction: float = 0.1,
                     seed: int = SEED) -> DataFrame:
    """Fit on a seeded fraction of cells, then size clusters over all cells."""
    valid = _valid(spark, folder)
    markers, start = _start(spark, folder, STANDARD_SET)
    sampled = valid.sample(withReplacement=False, fraction=fraction, seed=seed)
    state = _state(spark, folder, "kmeans_on_sample", sorted(start.items()), fraction, seed)
    run = cl.kmeans(sampled, markers, start, state_dir=state)
    sizes = cl.assign(valid, markers, run.centres).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"))
    centres = spark.createDataFrame(
        [(c, *x) for c, x in sorted(run.centres.items())],
        ", ".join(["cluster_id int"] + [f"{m} double" for m in markers]))
    return sizes.join(F.broadcast(centres), "cluster_id").select("cluster_id", "n", *markers)


def kmeans_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """K-means run separately on each sample's cells, all samples in shared scans."""
    from geocyte.operators.grouped_kmeans import kmeans_per_group
    markers, start = _start(spark, folder, STANDARD_SET)
    state = _state(spark, folder, "kmeans_per_sample", sorted(start.items()))
    return kmeans_per_group(_valid(spark, folder), "sample", markers, start, state_dir=state)


# --- saved models: classification and trimming ----------------------------------------

def cluster_model_intake(spark: SparkSession, folder: str) -> DataFrame:
    """A saved model's clusters with their trimming quotas."""
    q = tr.model_quotas(_model(spark, folder, SMALL_MODEL))
    return q.select("cluster_id", "n", "quota",
                    *[F.col("centre")[i].alias(m) for i, m in enumerate(DEFAULT_FEATURES)])


def classify_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid cell labelled with its nearest cluster of a saved model."""
    centres = cl.collect_centres(_model(spark, folder, LABEL_MODEL))
    assigned = cl.assign(_valid(spark, folder), DEFAULT_FEATURES, centres)
    return assigned.select("sample", "fsc_a", "ssc_a", "cluster_id", "dist")


def sample_cluster_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, its cells per saved-model cluster and their share of the sample."""
    labelled = classify_cells(spark, folder)
    per_pair = labelled.groupBy("sample", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    per_sample = per_pair.groupBy("sample").agg(F.sum("n").alias("_total"))
    return per_pair.join(per_sample, "sample").select(
        "sample", "cluster_id", "n", (F.col("n") / F.col("_total")).alias("share"))


def attach_trim_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cells with nearest saved cluster, distance and the cluster's removal quota."""
    return tr.attach_trim_quota(_valid(spark, folder), DEFAULT_FEATURES, _model(spark, folder, TRIM_MODEL))


def trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that survive removing each saved cluster's farthest tenth."""
    return tr.trim_outliers(attach_trim_quota(spark, folder), len(DEFAULT_FEATURES))


def trimmed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells removed as outliers, with their place in the removal order."""
    return tr.trimmed_cells(attach_trim_quota(spark, folder), len(DEFAULT_FEATURES))


def _trimmed_kmeans(spark: SparkSession, folder: str, job: str, model_id: str, set_id: str,
                    as_coded: bool = False) -> tuple[list[str], cl.KMeansRun]:
    """Trim each cluster of a saved model on the model's own markers, then re-cluster from a set of centres."""
    model = spark.read.parquet(f"{folder}/marker_models.parquet").where(F.col("model_id") == model_id)
    markers = list(model.first()["markers"])
    quota = tr.attach_trim_quota(_valid(spark, folder), markers, model)
    points = _as_points(tr.trim_outliers(quota, len(markers), first_cluster_by_feature=as_coded), markers)
    _, start = _start(spark, folder, set_id)
    state = _state(spark, folder, job, input_digest(model), sorted(start.items()))
    return markers, cl.kmeans(points, markers, start, state_dir=state)


def _as_points(trimmed: DataFrame, markers: list[str]) -> DataFrame:
    return trimmed.select("cluster_id", *[F.col("features")[i].alias(m) for i, m in enumerate(markers)])


def kmeans_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Trim each saved cluster's farthest tenth, then re-cluster from the standard centres."""
    markers, run = _trimmed_kmeans(spark, folder, "kmeans_trimmed", RECLUSTER_MODEL, STANDARD_SET)
    return cl.model_frame(spark, run, markers)


def kmeans_trimmed_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """As kmeans_trimmed, but cluster 1 loses its highest-Ly6C cells instead."""
    markers, run = _trimmed_kmeans(spark, folder, "kmeans_trimmed_as_coded", RECLUSTER_MODEL, STANDARD_SET, as_coded=True)
    return cl.model_frame(spark, run, markers)


def kmeans_nd_trimmed(spark: SparkSession, folder: str, model_id: str = "mm5_k5", set_id: str = "s5_k5") -> DataFrame:
    """Trim each cluster of a saved model on any markers, then re-cluster from a set of starting centres."""
    return cl.model_frame(spark, _trimmed_kmeans(spark, folder, "kmeans_nd_trimmed", model_id, set_id)[1])


def recluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, trim and re-cluster all cells, and count the cells that went from each old cluster to each new one.

    Trimmed cells have no new cluster.  Both models are written as text lines to a new folder.
    """
    out = f"{state_root(spark)}/recluster_report/{uuid.uuid4().hex}"
    valid = _valid(spark, folder)
    markers, run = _run(spark, folder, valid, STANDARD_SET, "kmeans")
    first = cl.model_frame(spark, run)
    write_lines(_model_lines(first), f"{out}/first_model")

    quota = tr.attach_trim_quota(valid, markers, first)
    kept = _as_points(tr.trim_outliers(quota, len(markers)), markers).withColumnRenamed("cluster_id", "old_id")
    _, rerun = _run(spark, folder, kept, TWIN_SET, "recluster_report")
    second = cl.model_frame(spark, rerun)
    write_lines(_model_lines(second), f"{out}/second_model")

    moved = cl.assign(kept, markers, cl.collect_centres(second)).groupBy(
        "old_id", F.col("cluster_id").alias("new_id")).agg(F.count(F.lit(1)).alias("n_cells"))
    trimmed = quota.groupBy(F.col("cluster_id").alias("old_id")).agg(
        F.least(F.count(F.lit(1)), F.max("quota")).alias("n_cells")).where("n_cells > 0")
    return moved.unionByName(trimmed.select("old_id", F.lit(None).cast("int").alias("new_id"), "n_cells"))


def kmeans_nd_random_start(spark: SparkSession, folder: str, k: int = 5, seed: int = SEED,
                           markers: tuple[str, ...] = ("ly6c", "cd11b", "sca1", "cd48", "b220")) -> DataFrame:
    """K-means on any markers from k distinct cells drawn with a seed: start, final mean and size per cluster."""
    valid = _valid(spark, folder)
    start = cl.sample_centres(valid, markers, k, seed)
    run = cl.kmeans(valid, markers, start, state_dir=_state(spark, folder, "kmeans_nd_random_start", k, seed, markers))
    return spark.createDataFrame([(c, run.sizes.get(c, 0), start[c], run.centres[c]) for c in sorted(start)],
                                 "cluster_id int, n bigint, start array<double>, centre array<double>")


def _model_lines(model: DataFrame) -> DataFrame:
    line = F.concat_ws("\t", F.col("cluster_id").cast("string"), F.col("n").cast("string"), F.col("centre").cast("array<string>"))
    by_id = Window.orderBy("cluster_id")  # k rows
    return model.select(F.row_number().over(by_id).cast("bigint").alias("seq"), line.alias("line"))


def cluster_model_text_nd(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means model on all markers as 'id TAB n TAB coordinates' lines in id order."""
    return _model_lines(kmeans_nd(spark, folder))


# --- cell populations over the study ----------------------------------------------------

def immune_response(spark: SparkSession, folder: str) -> DataFrame:
    """Mean share of each saved-model cluster among a sample's cells, per tissue kind and day.

    Cells are counted per sample before the experiments are joined; a cluster
    without cells in a sample counts as a share of 0.
    """
    ids = sorted(cl.collect_centres(_model(spark, folder, LABEL_MODEL)))
    per_cluster = F.array(*[F.struct(F.lit(c).cast("int").alias("cluster_id"), F.count_if(F.col("cluster_id") == c).alias("n"))
                            for c in ids])
    samples = classify_cells(spark, folder).groupBy("sample").agg(
        F.count(F.lit(1)).alias("total"), per_cluster.alias("clusters"))
    visits = load(spark, folder, "experiments").where(
        (F.col("sample") != cy.HEADER) & F.col("kind").isNotNull() & F.col("day").isNotNull()
    ).select("sample", "kind", "day").distinct()
    counted = visits.join(samples, "sample").select("kind", "day", "total", F.inline("clusters"))
    return counted.groupBy("kind", "day", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum("n").alias("n_cells"), F.avg(F.col("n") / F.col("total")).alias("mean_share"))


# --- raw export lines ---------------------------------------------------------------------

def cell_line_counts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Valid cells per sample of raw export lines, and how many of them have a marker that is no number."""
    unreadable = F.greatest(*[F.isnan(m) for m in MARKERS])
    return cy.valid_measurements(read_measurements(spark, paths)).groupBy("sample").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(unreadable).alias("n_unreadable"))


# --- estimates ------------------------------------------------------------------------

def approx_cluster_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved cluster, estimated distances below which 50, 90 and 99% of cells lie."""
    qs = [0.5, 0.9, 0.99]
    with_quota = attach_trim_quota(spark, folder)
    est = with_quota.groupBy("cluster_id").agg(
        F.percentile_approx("dist", qs, 10000).alias("_d"))
    return est.select(
        "cluster_id",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_d").alias("d"))).alias("x"),
    ).select("cluster_id", F.col("x.q").alias("q"), F.col("x.d").alias("dist_est"))


def approx_cells_per_sample_distinct_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, valid cells and an estimate of their distinct 14-marker vectors."""
    valid = _valid(spark, folder)
    counts = valid.groupBy("sample").agg(F.count(F.lit(1)).alias("n"))
    est = distinct_count_estimate(valid, "sample", F.struct(*MARKERS))
    return counts.join(est, "sample").select("sample", "n", "n_distinct_est")
