"""Readers and writers for the delimited text the exports and reports use.

Readers take one or many paths (files or folders) and read them as one
table, keeping repeated lines.  A line is split on its delimiter; fields
missing at the end of a short line become null, exactly like the Parquet
copies of the exports, so every operator accepts either source.  Header lines
are kept as data rows: the operators drop them wherever they occur.

Writers produce plain text lines (no header, no quoting) through
``DataFrame.write.text``; ``write.csv`` would quote empty strings and strip
leading spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocyte.functions import text
from geocyte.sources import tables


def _fields(spark: SparkSession, paths: Sequence[str] | str, delimiter: str) -> DataFrame:
    if isinstance(paths, str):
        paths = [paths]
    lines = spark.read.text(list(paths))
    # Filters on the fields are not pushed below an explode, so each line is split once.
    return lines.select(F.explode(F.array(text.split_no_trailing(F.col("value"), delimiter))).alias("f"))


def _typed(fields: DataFrame, schema: T.StructType, unreadable: dict[str, float] | None = None) -> DataFrame:
    """Cast fields by position.  ``unreadable`` gives what stands for text that is no number in a full line,
    where null would mean that the field was missing."""
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("f"), i)
        if field.dataType != T.StringType():
            raw = raw.try_cast(field.dataType)
            if field.name in (unreadable or {}):
                raw = F.when(F.size("f") == len(schema.fields), F.coalesce(raw, F.lit(unreadable[field.name]).cast(field.dataType)))
        cols.append(raw.alias(field.name))
    return fields.select(*cols)


def read_places(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Tab-separated place export lines as the ``places`` table."""
    return _typed(_fields(spark, paths, "\t"), tables.PLACES)


def read_photos(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Tab-separated photo export lines (any number of inputs) as the ``photos`` table.

    A line of six fields is complete; an accuracy that is no integer reads as -1.
    """
    return _typed(_fields(spark, paths, "\t"), tables.PHOTOS, {"accuracy": -1})


def photo_line_fields(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """What photo export lines of five fields or more hold, unchanged, and whether they are complete (six fields)."""
    fields = _fields(spark, paths, "\t").withColumn("n_fields", F.size("f")).where("n_fields >= 5")
    return fields.select(
        *[F.get("f", i).alias(name) for i, name in ((0, "photo_id"), (2, "tags"), (4, "place_id"))], "n_fields",
        (F.col("n_fields") >= 6).alias("complete"), text.parse_int(F.get("f", 5)).alias("accuracy"))


def read_measurements(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Comma-separated cell export lines as the ``measurements`` table.

    Rows with more than the 17 expected fields are not cells and are dropped;
    scatter values stay text, so the operators decide what an integer is.  A row
    of 17 fields is complete; a marker that is no number reads as NaN, and
    clustering on that marker fails.
    """
    fields = _fields(spark, paths, ",").where(F.size("f") <= len(tables.MEASUREMENTS.fields))
    return _typed(fields, tables.MEASUREMENTS, dict.fromkeys(tables.MARKERS, float("nan")))


def read_experiments(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Comma-separated experiment sheet lines as the ``experiments`` table (8 fields)."""
    fields = _fields(spark, paths, ",").where(F.size("f") <= len(tables.EXPERIMENTS.fields))
    return _typed(fields, tables.EXPERIMENTS)


def read_locality_counts(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Saved 'locality TAB n' lines as (locality, n_photos); the count follows the last tab."""
    if isinstance(paths, str):
        paths = [paths]
    lines = spark.read.text(list(paths)).where(F.col("value") != "")
    cut = F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 1)
    count = F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 2)
    return lines.select(cut.alias("locality"), count.try_cast("bigint").alias("n_photos"))


def read_cluster_model(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Saved 'id TAB n TAB x1 TAB x2 ...' model lines as (cluster_id, n, centre).

    A trailing tab (written by some model writers) is accepted.
    """
    fields = _fields(spark, paths, "\t").where(F.size("f") >= 3)
    return fields.select(
        F.get(F.col("f"), 0).try_cast("int").alias("cluster_id"),
        F.get(F.col("f"), 1).try_cast("bigint").alias("n"),
        F.transform(F.slice("f", 3, F.size("f") - 2), lambda x: x.try_cast("double")).alias("centre"),
    )


# --- writers ---------------------------------------------------------------------

def write_lines(numbered: DataFrame, path: str) -> None:
    """Write (seq, line) rows as text lines in seq order; the folder is replaced.

    Rows are range-partitioned by seq, so part files in name order hold the
    lines in seq order.
    """
    (numbered.repartitionByRange("seq").sortWithinPartitions("seq")
     .select("line").write.mode("overwrite").text(path))


def write_shards(sharded: DataFrame, path: str, shard: str = "shard", key: str = "locality_key",
                 columns: Sequence[str] = ("locality_key", "n_photos")) -> None:
    """One folder per shard of key-sorted 'key TAB value' lines.

    Range partitioning on (shard, key) spreads a large shard over many
    tasks; every part file is sorted and part files follow key order.
    """
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")
    (sharded.repartitionByRange(shard, key).sortWithinPartitions(shard, key)
     .select(shard, line).write.mode("overwrite").partitionBy(shard).text(path))

