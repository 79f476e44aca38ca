"""Whiten embeddings: centre them and scale their leading components to unit variance.

Vectors are rounded to a grid of whole numbers, and mean and covariance are taken
over the distinct ones, so that copies carry no weight.  Tasks sum their blocks of
vectors; the driver sees one matrix of dimension by dimension, finds its leading
components by spectral divide and conquer, and sends them to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocyte.llm.spectral import leading_components
from geocyte.session import state_root

SCALE, COMPONENTS = 256, 4


def grid_vectors(embeddings: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows whose vector is complete and finite, with ``x``: each entry times ``scale``, rounded down."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(F.col(column).isNotNull() & finite).withColumn(
        "x", F.transform(column, lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))))


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors as a matrix of whole numbers; a shorter vector ends in zeros."""
    for batch in batches:
        lists = batch.column("x")
        sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        x = np.zeros((batch.num_rows, dimensions), dtype=np.int64)
        x[np.arange(dimensions) < sizes[:, None]] = values
        yield batch, x


def _total(vectors: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the matrix that ``part`` gives for a block of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(x) for _, x in _blocks(batches, dimensions))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": list(total)})

    # One list per row of the matrix, with an entry per task.
    added = F.aggregate(F.slice("rows", 2, F.size("rows")), F.element_at("rows", 1),
                        lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    rows = vectors.select("x").mapInArrow(run, f"i int, row array<{kind}>").groupBy("i").agg(
        F.collect_list("row").alias("rows")).select("i", added.alias("row")).collect()
    return np.array([r["row"] for r in sorted(rows)])


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS,
           scale: int = SCALE) -> DataFrame:
    """The leading whitened components of every embedding.

    ``embeddings`` needs vec_id and an array column; a vector that is null or has
    null or non-finite entries is left out, and one shorter than the longest is
    filled up with zeros.  Returns a row per vector and component (numbered from 1
    by falling variance; a component has either sign): vec_id, component, n
    (distinct vectors), deviation (squared distance from the mean, times n * n;
    null beyond 64 bits), whitened, explained (share of the whole variance) and
    identity_error (how far the components' covariance is from the identity).
    Where the vectors do not vary, whitened is null.  Repeated rows are returned each.
    """
    state_root(embeddings.sparkSession)
    rows = grid_vectors(embeddings, column, scale)
    distinct = rows.select("x").distinct().checkpoint(eager=True)
    n, dimensions = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if not dimensions:
        return embeddings.sparkSession.createDataFrame([], schema)

    sums = _total(distinct, dimensions, lambda x: x.sum(axis=0, keepdims=True), "bigint")[0]
    mean = sums / n

    def outer(axes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - mean) @ axes
            return centred.T @ centred
        return part

    covariance = _total(distinct, dimensions, outer(np.eye(dimensions)), "double") / n
    variances, axes = leading_components(covariance, components)
    whole, found = float(np.trace(covariance)), len(variances)
    # A component without variance has no unit scale.
    varies = variances > dimensions * np.finfo(float).eps * whole
    axes = axes[:, varies] / np.sqrt(variances[varies])
    error = float(np.abs(_total(distinct, dimensions, outer(axes), "double") / n - np.eye(len(axes.T))).max()) if varies.any() else None
    explained = [float(v) / whole if whole else None for v in variances]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches, dimensions):
            gaps = n * x - sums
            # Whole numbers wrap at 64 bits, so a sum that fits is exact.
            fits = (gaps.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            white = np.full((len(x), found), np.nan)
            white[:, varies] = (x - mean) @ axes
            white = white.ravel()
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), found))),
                "component": pa.array(np.tile(np.arange(1, found + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(len(white), n), pa.int64()),
                "deviation": pa.array(np.repeat((gaps * gaps).sum(axis=1), found), mask=np.repeat(~fits, found)),
                "whitened": pa.array(white, mask=np.isnan(white)),
                "explained": pa.array(explained * len(x), pa.float64()),
                "identity_error": pa.array([error] * len(white), pa.float64())})

    return rows.select(F.col("vec_id").cast("bigint"), "x").mapInArrow(run, schema)
