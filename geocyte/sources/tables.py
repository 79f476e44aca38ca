"""Fixed schemas of the input tables and Parquet loaders.

Every input arrives raw, exactly as the exports deliver it: header lines appear
as data rows, a field missing at the end of a line is null, nothing is
de-duplicated.  The operators clean the rows themselves, so they behave the
same whether the rows were loaded from Parquet or parsed from delimited text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker columns of a cell export, in field order: markers 0 to 13.
MARKERS = (
    "cd48", "ly6g", "cd117", "sca1", "cd11b", "cd150", "cd11c", "b220", "ly6c",
    "marker_9", "marker_10", "marker_11", "marker_12", "marker_13",
)

# The three markers the standard clustering uses, in feature order.
DEFAULT_FEATURES = ("ly6c", "cd11b", "sca1")


def markers_by_index(indices) -> tuple[str, ...]:
    """Marker column names for marker numbers 0 to 13 (marker d is export field d + 3).

    ``markers_by_index((8, 4, 3))`` gives the standard features ly6c, cd11b, sca1.
    """
    return tuple(MARKERS[i] for i in indices)


PLACES = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("woeid", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("place_type_id", T.StringType()),
    T.StructField("place_url", T.StringType()),
])

PHOTOS = T.StructType([
    T.StructField("photo_id", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("date_taken", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("accuracy", T.IntegerType()),
])

MEASUREMENTS = T.StructType(
    [T.StructField("sample", T.StringType()),
     T.StructField("fsc_a", T.StringType()),
     T.StructField("ssc_a", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MARKERS])

EXPERIMENTS = T.StructType([
    T.StructField(c, T.StringType())
    for c in ("sample", "date", "experiment", "day", "subject", "kind",
              "instrument", "researchers")
])

CLUSTER_MODELS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("centre", T.ArrayType(T.DoubleType())),
])

START_CENTRES = T.StructType([
    T.StructField("set_id", T.StringType()),
    T.StructField("markers", T.ArrayType(T.StringType())),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("centre", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "places": PLACES,
    "photos": PHOTOS,
    "measurements": MEASUREMENTS,
    "experiments": EXPERIMENTS,
    "cluster_models": CLUSTER_MODELS,
    "start_centres": START_CENTRES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder/name.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
