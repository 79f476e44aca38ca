"""Tables that grow by identified batches, each batch a folder of its own.

A batch is written in overwrite mode to ``batch=<id>``, so one that comes again
after a stop replaces itself and counts once.  Readers put the batches together by
key: counts add up, and of replaced rows the latest batch's stand.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocyte.sources import files


def write_batch(rows: DataFrame, path: str, batch_id: str | int) -> None:
    """Write a batch's rows, in place of an earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={quote(str(batch_id), safe='')}")


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    schema = f"{schema}, batch string"
    if not files.list_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_sums(spark: SparkSession, path: str, keys: Sequence[str], count: str, schema: str) -> DataFrame:
    """Per key, the sum of ``count`` over all batches."""
    return _batches(spark, path, schema).groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """Per key, the values of its latest batch; batches are numbered."""
    newest = _batches(spark, path, schema).groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch").cast("bigint")).alias("_newest"))
    return newest.select(*keys, *(F.col(f"_newest.{v}").alias(v) for v in values))
