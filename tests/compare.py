"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Row


def normalise(value, digits: int = 9):
    """A hashable, engine-neutral form: structs and lists become tuples, floats are rounded."""
    if isinstance(value, Row):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, bool):
        return value
    return value


def rows_equal(spark_df, duck_con, sql: str, digits: int = 9) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows and the same column names."""
    left_cols = spark_df.columns
    result = duck_con.execute(sql)
    right_cols = [d[0] for d in result.description]
    right = Counter(normalise(tuple(r), digits) for r in result.fetchall())
    left = Counter(normalise(tuple(r), digits) for r in spark_df.collect())
    if left_cols != right_cols:
        return False, f"columns differ: {left_cols} vs {right_cols}"
    if left != right:
        only_left = list((left - right).elements())[:5]
        only_right = list((right - left).elements())[:5]
        return False, (f"{sum(left.values())} vs {sum(right.values())} rows; "
                       f"only in Spark: {only_left}; only in DuckDB: {only_right}")
    return True, f"{sum(left.values())} rows"
