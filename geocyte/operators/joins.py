"""Dimension joins that broadcast only after checking the dimension's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in bytes of its column values, that is copied to every
# task instead of shuffling the fact table.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_size(dim: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a DataFrame as it is now, bytes measured on its JSON form."""
    row = dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*dim.columns)))), F.lit(0)).alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"])


def fits_broadcast(dim: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when the measured dimension is small enough to copy to every task."""
    return measured_size(dim)[1] <= max_broadcast_bytes


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner",
                   small: bool | None = None, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension if it is small.

    The dimension is measured first (unless the caller already knows, e.g. for
    a filtered copy of a measured dimension); within the limit it is broadcast
    (no shuffle of the fact table, immune to skewed keys), beyond it the join is
    a shuffle join, where adaptive execution splits skewed keys.  Nothing stays
    cached, so a later job sees the tables as they are then.
    """
    if small is None:
        small = fits_broadcast(dim, max_broadcast_bytes)
    if small:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
