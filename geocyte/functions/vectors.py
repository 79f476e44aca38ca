"""Column expressions for feature vectors and nearest-centre search.

Centres are small (k rows of d values) and travel as literals in the
expression, so assigning points to centres is a plain projection: no join and no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to so many squared differences are written out in the generated code; more would not compile.
MAX_WRITTEN_TERMS = 200


def _literal(v: float | str) -> str:
    """A double literal in SQL text that parses back to exactly ``v``; text names a double column."""
    return f"`{v}`" if isinstance(v, str) else f"({float(v)!r}D)"


def _distance_sql(features: Sequence[str], centre: Sequence[float | str]) -> str:
    terms = [f"(`{f}` - {_literal(c)}) * (`{f}` - {_literal(c)})" for f, c in zip(features, centre)]
    return f"sqrt({' + '.join(terms)})"


def _nearest_of_list(features: Sequence[str], centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct (dist, cluster_id) of the nearest centre, with all centres in one array value."""
    rows = ", ".join(f"named_struct('id', {int(cid)}, 'at', array({', '.join(map(_literal, c))}))" for cid, c in centres)

    def distance(centre: Column) -> Column:
        gaps = [F.col(f"`{f}`") - centre["at"][i] for i, f in enumerate(features)]
        return F.struct(F.sqrt(reduce(lambda a, b: a + b, [g * g for g in gaps])).alias("dist"), centre["id"].alias("cluster_id"))

    return F.array_min(F.transform(F.expr(f"array({rows})"), distance))


def with_nearest_many(df: DataFrame, features: Sequence[str],
                      models: Sequence[Sequence[tuple[int, Sequence[float]]]], prefix: str = "_a") -> DataFrame:
    """Add one struct column ``{prefix}{i}`` = (dist, cluster_id) per centre set ``models[i]``.

    ``features`` are double columns of ``df``, in centre order.  Every
    centre's distance is projected once as its own column; the minimum and
    the lowest id reaching it are then read from those columns, so the work
    grows linearly with the number of centres.  The expressions are sent as
    SQL text, two projections for all sets together, which keeps building
    the plan cheap when there are many centres.  A set with more than
    ``MAX_WRITTEN_TERMS`` coordinates is searched as one array instead.
    """
    distance_cols = []
    picks = []
    lists = {}
    for i, centres in enumerate(models):
        ordered = sorted(centres, key=lambda c: c[0])
        if len(ordered) * len(features) > MAX_WRITTEN_TERMS:
            lists[f"{prefix}{i}"] = _nearest_of_list(features, ordered)
            continue
        names = [f"{prefix}{i}_d{j}" for j in range(len(ordered))]
        distance_cols += [f"{_distance_sql(features, c)} AS `{n}`" for (_, c), n in zip(ordered, names)]
        best = f"`{names[0]}`" if len(names) == 1 else f"least({', '.join(f'`{n}`' for n in names)})"
        if len(ordered) == 1:
            cid = str(int(ordered[0][0]))
        else:
            cid = "coalesce(" + ", ".join(
                f"CASE WHEN `{n}` = {best} THEN {int(c)} END" for (c, _), n in zip(ordered, names)) + ")"
        picks.append(f"named_struct('dist', {best}, 'cluster_id', {cid}) AS `{prefix}{i}`")
    keep = [f"`{c}`" for c in df.columns]
    staged = df.withColumns(lists) if lists else df
    return staged.selectExpr(*keep, *lists, *distance_cols).selectExpr(*keep, *lists, *picks)


def with_nearest(df: DataFrame, features: Sequence[str],
                 centres: Sequence[tuple[int, Sequence[float | str]]], name: str) -> DataFrame:
    """Add struct column ``name`` = (dist, cluster_id) of the nearest centre, ties to the lowest id.

    A coordinate given as text is the name of a double column of ``df``, for
    centres that differ from row to row.
    """
    out = with_nearest_many(df, features, [centres], prefix="_nearest_")
    return out.withColumnRenamed("_nearest_0", name)


def euclidean(a: Sequence[float], b: Sequence[float]) -> float:
    """Distance between two small vectors on the driver, summed in order."""
    total = 0.0
    for x, y in zip(a, b):
        total = total + (x - y) * (x - y)
    return math.sqrt(total)
