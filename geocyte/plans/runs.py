"""Complete runs: read inputs, run a job, write its outputs.

Outputs are folders that a rerun replaces whole, so a run stopped half-way
leaves nothing behind that a later run would mix with its own.  Text
outputs are 'name TAB value' lines without a header, in the job's order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocyte.functions import text as fn
from geocyte.operators import clustering as cl
from geocyte.operators import cytometry as cy
from geocyte.operators import photos as ph
from geocyte.operators import places as pl
from geocyte.operators import ranking
from geocyte.operators import trimming as tr
from geocyte.plans import cytometry_jobs, photo_jobs
from geocyte.session import state_path, state_root
from geocyte.sources.files import input_digest
from geocyte.sources import text as tio
from geocyte.sources.tables import DEFAULT_FEATURES, load


def _counts_lines(counts: DataFrame) -> DataFrame:
    numbered = ranking.number_rows(counts, [F.asc("locality_key")], "seq")
    return numbered.select("seq", F.concat_ws("\t", "locality", F.col("n_photos").cast("string")).alias("line"))


def _rank_lines(top: DataFrame, label: str = "locality", value: str = "n_photos") -> DataFrame:
    return top.select(F.col("rank").cast("bigint").alias("seq"),
                      F.concat_ws("\t", label, F.col(value).cast("string")).alias("line"))


def _report_lines(report: DataFrame) -> DataFrame:
    items = F.array_join(F.transform("top_tags", lambda t: fn.tag_item(t["tag"], t["n"])), " ")
    return report.select(F.col("rank").cast("bigint").alias("seq"),
                         F.concat_ws("\t", "locality", F.col("n_photos").cast("string"), items).alias("line"))


def run_photo_reports(spark: SparkSession, places: DataFrame, photos: DataFrame, out: str,
                      n: int = ph.TOP_LOCALITIES, k: int = ph.TOP_TAGS) -> ph.PhotoReports:
    """Write locality counts, the top-n list and the tag report from one place dimension; return them.

    ``places`` and ``photos`` come from Parquet (``tables.load``) or text
    (``text.read_places``, ``text.read_photos`` with several folders).
    """
    state_root(spark)
    dim = ph.locality_dimension(pl.valid_places(places)).checkpoint(eager=True)
    reports = ph.photo_reports(photos, dim, n, k)
    tio.write_lines(_counts_lines(reports.counts), f"{out}/locality_counts")
    tio.write_lines(_rank_lines(reports.top), f"{out}/top_localities")
    tio.write_lines(_report_lines(reports.report), f"{out}/tag_report")
    return reports


def run_top_localities_from_counts(spark: SparkSession, counts_paths: Sequence[str] | str, out: str,
                                   n: int = ph.TOP_LOCALITIES) -> None:
    """Rank saved 'locality TAB n' lines and write the top n (ties by name: the key is not saved)."""
    top = photo_jobs.top_localities_from_counts(tio.read_locality_counts(spark, counts_paths), n)
    tio.write_lines(_rank_lines(top), out)


def run_locality_shards(spark: SparkSession, folder: str, out: str) -> None:
    """Write locality counts as six key-sorted shard folders."""
    shards = photo_jobs.locality_shards(spark, folder)
    tio.write_shards(shards, out)


def run_clean_places(spark: SparkSession, places: DataFrame, out: str) -> dict[str, int]:
    """Write the place dimension and the rejected rows with their reason; return the counts."""
    dim = pl.valid_places(places)
    rejects = pl.place_rejects(places, dim)
    dim.write.mode("overwrite").parquet(f"{out}/places")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    written = spark.read.parquet(f"{out}/places").count()
    rejected = spark.read.parquet(f"{out}/rejects").count()
    return {"input": places.count(), "kept": written, "rejected": rejected}


def run_place_names(spark: SparkSession, places: DataFrame, out: str) -> None:
    """Write 'place_id TAB locality' lines for every locality and neighbourhood row; the folder is replaced."""
    names = pl.place_locality_names(places)
    names.select(F.concat("place_id", F.lit("\t"), F.coalesce("locality", F.lit("")))).write.mode("overwrite").text(out)


def run_photo_intake(spark: SparkSession, photos: DataFrame, out: str) -> None:
    """Write typed photo rows with a place id, and the rows without one to a reject folder."""
    typed = photos.select(
        *photos.columns,
        F.col("accuracy").isNotNull().alias("complete"),
        fn.count_pieces(F.col("tags")).alias("tag_count"))
    typed.where(F.col("place_id").isNotNull()).write.mode("overwrite").parquet(f"{out}/photos")
    photos.where(F.col("place_id").isNull()).write.mode("overwrite").parquet(f"{out}/rejects")


def run_measurement_intake(spark: SparkSession, measurements: DataFrame, out: str,
                           on_error: str = "drop") -> None:
    """Write typed cell rows, and rows with non-integer scatter (raw) to a reject folder.

    With ``on_error="fail"`` the job stops at the first such row instead.
    """
    cy.cell_rows(measurements, on_error).write.mode("overwrite").parquet(f"{out}/cells")
    if on_error == "drop":
        cy.scatter_rejects(measurements).write.mode("overwrite").parquet(f"{out}/rejects")


def run_experiment_intake(spark: SparkSession, experiments: DataFrame, out: str) -> None:
    """Write complete experiment rows with their researcher lists."""
    cy.experiment_rows(experiments).write.mode("overwrite").parquet(out)


def run_rank_researchers(spark: SparkSession, experiment_paths: Sequence[str] | str,
                         measurement_paths: Sequence[str] | str, out: str) -> None:
    """Read the text sheets and exports, and write 'researcher TAB n' lines in rank order."""
    valid = cy.valid_measurements(tio.read_measurements(spark, measurement_paths))
    pairs = cy.sample_researchers(tio.read_experiments(spark, experiment_paths))
    totals = cy.measurements_per_researcher(
        cy.researcher_sample_counts(cy.measurements_per_sample(valid), pairs))
    tio.write_lines(_rank_lines(cy.rank_researchers(totals), "researcher", "n"), out)


def model_lines(run: cl.KMeansRun) -> list[str]:
    """'id TAB n TAB coordinates' lines in id order (Python's repr of a float reads back exactly)."""
    return ["\t".join([str(c), str(n)] + [repr(float(v)) for v in x]) for c, n, x in run.model_rows()]


def _write_model(spark: SparkSession, run: cl.KMeansRun, out: str) -> None:
    rows = [(i + 1, line) for i, line in enumerate(model_lines(run))]
    tio.write_lines(spark.createDataFrame(rows, "seq bigint, line string"), out)


def run_kmeans(spark: SparkSession, measurements: DataFrame, start: cl.Centres, markers: Sequence[str],
               out: str, max_iter: int = cl.MAX_ITER, tol: float = cl.TOL, state_dir: str | None = None) -> None:
    """Cluster valid cells and write the model lines; steps are saved under ``state_dir``."""
    valid = cy.valid_measurements(measurements)
    state = state_dir or state_path(spark, "run_kmeans", out, input_digest(measurements), sorted(start.items()), tuple(markers),
                                    max_iter, tol)
    _write_model(spark, cl.kmeans(valid, markers, start, max_iter, tol, state_dir=state), out)


def run_kmeans_random_start(spark: SparkSession, measurements: DataFrame, k: int, markers: Sequence[str], out: str,
                            seed: int = 0, max_iter: int = cl.MAX_ITER, tol: float = cl.TOL) -> None:
    """Cluster valid cells from k distinct cells drawn with a seed, and write the model lines."""
    start = cl.sample_centres(cy.valid_measurements(measurements), markers, k, seed)
    run_kmeans(spark, measurements, start, markers, out, max_iter, tol)


def run_kmeans_trimmed(spark: SparkSession, measurements: DataFrame, model_paths: Sequence[str] | str,
                       start: cl.Centres, out: str, fraction: float = tr.TRIM_FRACTION,
                       first_cluster_by_feature: bool = False, max_iter: int = cl.MAX_ITER,
                       tol: float = cl.TOL, markers: Sequence[str] = DEFAULT_FEATURES) -> None:
    """Read a saved model folder, trim its clusters, re-cluster the rest and write the new model."""
    model = tio.read_cluster_model(spark, model_paths)
    valid = cy.valid_measurements(measurements)
    quota = tr.attach_trim_quota(valid, markers, model, fraction)
    kept = tr.trim_outliers(quota, len(markers), first_cluster_by_feature)
    points = kept.select(*[F.col("features")[i].alias(m) for i, m in enumerate(markers)])
    state = state_path(spark, "run_kmeans_trimmed", out, input_digest(measurements), input_digest(model), sorted(start.items()),
                       tuple(markers), fraction, first_cluster_by_feature, max_iter, tol)
    _write_model(spark, cl.kmeans(points, markers, start, max_iter, tol, state_dir=state), out)


def standard_start(spark: SparkSession, folder: str, set_id: str = cytometry_jobs.STANDARD_SET):
    """(markers, centres) of a named start centre set in ``folder``."""
    return cl.collect_centre_set(load(spark, folder, "start_centres").where(F.col("set_id") == set_id))
