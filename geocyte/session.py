"""Spark session helpers and the shared folder for durable job state.

Jobs that must survive lost executors or a restart of the application keep
their state (k-means centres per step, streaming checkpoints, result tables)
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
read from the session; only a local session without one gets a fresh private
folder, which is what tests and laptop runs use.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_STATE_ROOT_KEY = "spark.checkpoint.dir"
_local_roots: dict[str, str] = {}


# Change this when the layout of saved state changes; state of another layout is not read.
STATE_FORMAT = 3


def get_spark(master: str | None = None, app_name: str = "geocyte",
              shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for these jobs: AQE on, UI off, UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and saved job state.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A local session
    without one gets a private temporary folder, remembered for the session.
    A cluster session without one is an error: a machine-local folder would be
    lost with its executor.
    """
    root = spark.conf.get(_STATE_ROOT_KEY, None)
    if not root:
        root = _local_roots.get(spark.sparkContext.applicationId)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="geocyte-state-")
        _local_roots[spark.sparkContext.applicationId] = root
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_path(spark: SparkSession, job: str, *identity: object) -> str:
    """A stable folder under the state root for one job over one input.

    The same job over the same inputs and parameters maps to the same folder,
    so a restarted run finds what the stopped one saved.
    """
    digest = hashlib.sha1(
        "\x1f".join(repr(p) for p in (STATE_FORMAT, *identity)).encode("utf-8")).hexdigest()[:16]
    return f"{state_root(spark)}/{job}/{digest}"
