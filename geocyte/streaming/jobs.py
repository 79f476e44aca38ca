"""Streaming versions of the counting and labelling jobs.

Facts (photos, measurements) arrive as a stream of Parquet files; dimensions
(places, experiments, models) are static.  Every job runs with a checkpoint
under the session's state folder, so a restarted run continues from the
offsets it committed: no row is lost and none is counted twice.

Running totals use Spark's state store (a streaming ``groupBy``) in update
mode.  Each micro-batch writes the updated totals of its keys to a folder of its
own, and one replayed after a failure replaces itself; readers take each key's
latest total.  Labelled rows go to Spark's file sink, whose commit log makes
appends exactly-once.  If a file that was read has changed or gone, or a dimension
has changed, the totals start afresh.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocyte.functions import text
from geocyte.operators import clustering as cl
from geocyte.operators import cytometry as cy
from geocyte.operators import photos as ph
from geocyte.operators import places as pl
from geocyte.operators.incremental import read_latest, write_batch
from geocyte.operators.joins import join_dimension
from geocyte.session import state_path
from geocyte.sources.files import follow_input, input_digest
from geocyte.sources.tables import DEFAULT_FEATURES, SCHEMAS, load, table_path

# Files taken per micro-batch: bounds each batch's size while a backlog is read.
FILES_PER_TRIGGER = 64
PHOTO_TABLES = ["photos", "places"]


def read_stream(spark: SparkSession, folder: str, name: str,
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A fact table of ``folder`` read as a stream of its Parquet files.

    The table may be one file or a folder of files.  It is named through a
    one-character glob so the stream source watches the enclosing folder
    either way, and new files of the table are picked up by later runs.
    """
    path = table_path(folder, name)
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def run_updates(updates: DataFrame, table: str, checkpoint: str) -> None:
    """Run a streaming aggregation until all available input is processed, writing each micro-batch's updated rows."""
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_appends(rows: DataFrame, table: str, checkpoint: str) -> None:
    """Append stream rows to a Parquet table exactly once, until input runs out."""
    query = (rows.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint)
             .option("path", table)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


@contextmanager
def _state(spark: SparkSession, job: str, folder: str, facts: str, *dimensions: str) -> Iterator[tuple[str, str]]:
    """Folders for a job's table and checkpoint, for as long as the files read so far stay as they are."""
    root = state_path(spark, job, folder, input_digest(*(load(spark, folder, name) for name in dimensions)))
    state = follow_input(spark, root, load(spark, folder, facts))
    yield f"{state}/table", f"{state}/checkpoint"
    follow_input(spark, root, load(spark, folder, facts))  # notes files that came meanwhile


def _counted(spark: SparkSession, job: str, folder: str, tables: Sequence[str], updates: DataFrame,
             keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """The running totals of ``updates``; ``tables`` names the streamed table, then the static ones."""
    with _state(spark, job, folder, *tables) as (table, checkpoint):
        run_updates(updates.select(*keys, *values), table, checkpoint)
    return read_latest(spark, table, keys, values, schema)


# --- photos -------------------------------------------------------------------------

def _tag_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return ph.locality_dimension(pl.valid_places(load(spark, folder, "places")))


def photos_per_locality_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Complete photo rows per locality, kept current over a photo stream."""
    photos = read_stream(spark, folder, "photos").where(
        F.col("place_id").isNotNull() & F.col("accuracy").isNotNull()).select("place_id")
    dim = pl.valid_places(load(spark, folder, "places")).select("place_id", "locality_key")
    updates = join_dimension(photos, dim, "place_id").groupBy("locality_key").agg(
        F.count(F.lit(1)).alias("n_photos"))
    counts = _counted(spark, "photos_per_locality_stream", folder, PHOTO_TABLES, updates,
                      ["locality_key"], ["n_photos"], "locality_key string, n_photos bigint")
    return counts.select("locality_key", text.short_name(F.col("locality_key")).alias("locality"),
                         "n_photos")


def _tag_updates(spark: SparkSession, folder: str) -> DataFrame:
    photos = read_stream(spark, folder, "photos")
    cleaned = ph.clean_photo_tags(photos, _tag_dimension(spark, folder))
    return ph.locality_tag_counts(cleaned)


def locality_tag_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tag occurrences per locality, kept current over a photo stream."""
    return _counted(spark, "locality_tag_counts_stream", folder, PHOTO_TABLES, _tag_updates(spark, folder),
                    ["locality_key", "tag"], ["n"], "locality_key string, tag string, n bigint")


def top_localities_with_tags_stream(spark: SparkSession, folder: str, n: int = ph.TOP_LOCALITIES,
                                    k: int = ph.TOP_TAGS) -> DataFrame:
    """The tag report over a photo stream: two running aggregates, ranked when read."""
    photos = read_stream(spark, folder, "photos").where(F.col("place_id").isNotNull()).select("place_id")
    dim = _tag_dimension(spark, folder)
    placed = join_dimension(photos, dim.select("place_id", "locality_key"), "place_id")
    counts = _counted(spark, "top_localities_with_tags_stream/counts", folder, PHOTO_TABLES,
                      placed.groupBy("locality_key").agg(F.count(F.lit(1)).alias("n_photos")),
                      ["locality_key"], ["n_photos"], "locality_key string, n_photos bigint")
    tags = _counted(spark, "top_localities_with_tags_stream/tags", folder, PHOTO_TABLES, _tag_updates(spark, folder),
                    ["locality_key", "tag"], ["n"], "locality_key string, tag string, n bigint")
    top = ph.top_localities(counts, n)
    top_tags = ph.top_tags_per_locality(
        tags.join(F.broadcast(top.select("locality_key")), "locality_key", "left_semi"), k)
    return ph.with_tag_lists(top, ph.tag_lists(top_tags))


# --- cells ----------------------------------------------------------------------------

def researcher_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Credited valid cells per researcher, kept current over a measurement stream.

    The stream keeps counts per sample; the experiments are joined when they are read.
    """
    valid = cy.valid_measurements(read_stream(spark, folder, "measurements")).select("sample")
    per_sample = _counted(spark, "researcher_counts_stream", folder, ["measurements"], cy.measurements_per_sample(valid),
                          ["sample"], ["n"], "sample string, n bigint")
    pairs = cy.sample_researchers(load(spark, folder, "experiments"))
    return cy.measurements_per_researcher(cy.researcher_sample_counts(per_sample, pairs))


def _labelled_stream(spark: SparkSession, folder: str, model_id: str) -> DataFrame:
    model = load(spark, folder, "cluster_models").where(F.col("model_id") == model_id)
    centres = cl.collect_centres(model)
    valid = cy.valid_measurements(read_stream(spark, folder, "measurements"))
    return cl.assign(valid, DEFAULT_FEATURES, centres)


def classify_cells_stream(spark: SparkSession, folder: str, model_id: str = "m_k8") -> DataFrame:
    """Valid cells labelled with their nearest saved-model cluster as they arrive."""
    labelled = _labelled_stream(spark, folder, model_id).select(
        "sample", "fsc_a", "ssc_a", "cluster_id", "dist")
    with _state(spark, f"classify_cells_stream/{model_id}", folder, "measurements", "cluster_models") as (table, checkpoint):
        run_appends(labelled, table, checkpoint)
    return spark.read.parquet(table)


def marker_means_per_cluster_stream(spark: SparkSession, folder: str, model_id: str = "m_k8") -> DataFrame:
    """Per saved-model cluster, running cell count and marker means over a measurement stream."""
    labelled = _labelled_stream(spark, folder, model_id)
    updates = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(f"sum_{m}") for m in DEFAULT_FEATURES])
    sums = _counted(spark, f"marker_means_per_cluster_stream/{model_id}", folder, ["measurements", "cluster_models"], updates, ["cluster_id"],
                    ["n", *[f"sum_{m}" for m in DEFAULT_FEATURES]],
                    "cluster_id int, n bigint, " + ", ".join(f"sum_{m} double" for m in DEFAULT_FEATURES))
    return sums.select("cluster_id", "n", *[(F.col(f"sum_{m}") / F.col("n")).alias(m) for m in DEFAULT_FEATURES])


STREAM_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "photos_per_locality_stream": photos_per_locality_stream,
    "locality_tag_counts_stream": locality_tag_counts_stream,
    "top_localities_with_tags_stream": top_localities_with_tags_stream,
    "researcher_counts_stream": researcher_counts_stream,
    "classify_cells_stream": classify_cells_stream,
    "marker_means_per_cluster_stream": marker_means_per_cluster_stream,
}
