"""Cell measurements and experiments: validation, per-sample and per-researcher counts.

A cell row is a measurement row that is not a header, has all 14 markers and
integer scatter values; it is valid when both scatter values lie in the
instrument's range.  Researchers are credited with every valid cell of every
sample their experiment rows name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocyte.functions import text
from geocyte.operators import ranking
from geocyte.operators.joins import join_dimension
from geocyte.sources.tables import EXPERIMENTS, MARKERS

HEADER = "sample"
SCATTER_MIN = 1
SCATTER_MAX = 150000


def _not_header() -> Column:
    return F.col("sample") != HEADER


def _markers_present() -> Column:
    return ~F.greatest(*[F.col(m).isNull() for m in MARKERS])


def _scatter_ok() -> Column:
    return text.integer_text(F.col("fsc_a")) & text.integer_text(F.col("ssc_a"))


def _typed(m: DataFrame) -> DataFrame:
    return m.select(
        "sample",
        text.parse_int(F.col("fsc_a")).alias("fsc_a"),
        text.parse_int(F.col("ssc_a")).alias("ssc_a"),
        *MARKERS,
    )


def cell_rows(m: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed cell rows: headers and short rows dropped, scatter parsed, no range filter.

    ``on_error="drop"`` drops rows whose scatter text is not an integer;
    ``"fail"`` stops the job at the first such row.
    """
    rows = m.where(_not_header() & _markers_present())
    if on_error == "fail":
        rows = rows.withColumn("fsc_a", F.when(
            _scatter_ok(), F.col("fsc_a")).otherwise(F.raise_error(F.concat(
                F.lit("scatter value is not an integer in sample "), F.col("sample"),
                F.lit(": "), F.coalesce(F.col("fsc_a"), F.lit("null")), F.lit(", "),
                F.coalesce(F.col("ssc_a"), F.lit("null"))))))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    typed = _typed(rows.where(_scatter_ok()))
    return typed.where(F.col("fsc_a").isNotNull() & F.col("ssc_a").isNotNull())


def scatter_rejects(m: DataFrame) -> DataFrame:
    """Rows with every marker present but scatter text that is not an integer, raw."""
    return m.where(_not_header() & _markers_present() & ~_scatter_ok()).withColumn(
        "reason", F.lit("scatter"))


def in_range(lo: int = SCATTER_MIN, hi: int = SCATTER_MAX) -> Column:
    return F.col("fsc_a").between(lo, hi) & F.col("ssc_a").between(lo, hi)


def valid_measurements(m: DataFrame, lo: int = SCATTER_MIN, hi: int = SCATTER_MAX) -> DataFrame:
    """Cell rows with both scatter values in [lo, hi]; repeats stay."""
    return cell_rows(m).where(in_range(lo, hi))


def experiment_rows(experiments: DataFrame) -> DataFrame:
    """Complete experiment rows with their researcher list.

    A row counts when it is not a header, no field is null and researchers is
    non-empty.  The list splits researchers on ';' (trailing empty pieces
    dropped, inner ones kept) and trims each name of characters up to U+0020.
    """
    complete = F.greatest(*[F.col(c).isNull() for c in EXPERIMENTS.names])
    rows = experiments.where(_not_header() & ~complete & (F.col("researchers") != ""))
    names = F.transform(text.split_no_trailing(F.col("researchers"), ";"), text.trim_controls)
    return rows.select(*[c for c in EXPERIMENTS.names if c != "researchers"],
                       names.alias("researcher_list"))


def sample_researchers(experiments: DataFrame) -> DataFrame:
    """One (sample, researcher) row per credited name; repeats stay repeated."""
    return experiment_rows(experiments).select(
        "sample", F.explode("researcher_list").alias("researcher"))


def measurements_per_sample(valid: DataFrame) -> DataFrame:
    """Valid cells per sample."""
    return valid.groupBy("sample").agg(F.count(F.lit(1)).alias("n"))


def researcher_sample_counts(per_sample: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each sample's full count credited to every researcher row naming it.

    Cells are counted per sample before the join, so the join sees one row
    per sample instead of one per cell.
    """
    return per_sample.join(pairs, "sample").select("sample", "researcher", "n")


def measurements_per_researcher(credited: DataFrame) -> DataFrame:
    """Total credited cells per researcher name."""
    return credited.groupBy("researcher").agg(F.sum("n").cast("bigint").alias("n"))


def rank_researchers(totals: DataFrame) -> DataFrame:
    """All researchers by total descending, then name; rank from 1."""
    ranked = ranking.number_rows(totals, [F.desc("n"), F.asc("researcher")], "rank")
    return ranked.select("rank", "researcher", "n")


def measurement_status(m: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows per sample and the first reason that applies: (sample, status, n_rows).

    'header', 'short' (a marker missing), 'scatter' (not an integer), 'range',
    'no_experiment' (no researcher credited for the sample), else 'credited'.
    Rows are counted before the experiments are joined.
    """
    scatter = [F.col("fsc_a"), F.col("ssc_a")]
    are_integers = text.integer_text(scatter[0]) & text.integer_text(scatter[1])
    # An integer beyond the int range parses to null and is out of range too.
    in_limits = [F.coalesce(text.parse_int(c).between(SCATTER_MIN, SCATTER_MAX), F.lit(False)) for c in scatter]
    status = (
        F.when(~_not_header(), F.lit("header"))
        .when(~_markers_present(), F.lit("short"))
        .when(~are_integers, F.lit("scatter"))
        .when(~(in_limits[0] & in_limits[1]), F.lit("range"))
        .otherwise(F.lit("credited"))
    )
    counted = m.groupBy("sample", status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))
    credited = pairs.select("sample").distinct().withColumn("_credited", F.lit(True))
    return join_dimension(counted, credited, "sample", how="left").select(
        "sample", F.when((F.col("status") == "credited") & F.col("_credited").isNull(), F.lit("no_experiment"))
        .otherwise(F.col("status")).alias("status"), "n_rows")
