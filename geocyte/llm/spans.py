"""Find spans of a text with regular expressions, in Spark SQL functions only.

A match is marked by two control characters that no pattern contains; splitting
at the marks gives the matches and the lengths between them, and a running sum
of the lengths gives their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"
CONTEXT = 24


def _pieces(text: Column, kind: str, pattern: str) -> Column:
    """What stands between the starts of matches: the text before the first, then each match and what follows it."""
    def piece(p: Column, i: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), i.alias("i"),
            (F.length(p) - F.when(i > 0, 1).otherwise(0)).alias("length"),
            F.when(i > 0, F.substring_index(p, _CLOSE, 1)).alias("value"),
            F.right(F.translate(F.right(p, F.lit(CONTEXT + 1)), _CLOSE, ""), F.lit(CONTEXT)).alias("tail"),
            F.when(i > 0, F.left(F.substring_index(p, _CLOSE, -1), F.lit(2))).alias("after"))

    return F.transform(F.split(F.regexp_replace(text, pattern, f"{_OPEN}$0{_CLOSE}"), _OPEN, -1), piece)


def find_spans(docs: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Leftmost non-overlapping matches of each pattern, and one row of null kind per document.

    ``patterns`` maps a kind to its pattern and a cheap condition that the column
    ``text`` meets if it can match.  Returns row (numbers the rows of ``docs``),
    doc_id, text_key (a hash of the text), kind, start, end (code points, end
    exclusive), value, before and after (up to 24 and 2 characters).  Two matches
    of a kind do not overlap, matches of different kinds may.  A null text has
    none.
    """
    clean = F.translate("text", _OPEN + _CLOSE, _OTHER * 2)
    found = [F.when(can_match, _pieces(clean, kind, pattern)) for kind, (pattern, can_match) in patterns.items()]
    none = F.transform(F.array(F.lit(0)), lambda i: F.struct(
        F.lit(None).cast("string").alias("kind"), i.alias("i"), i.alias("length"),
        *(F.lit(None).cast("string").alias(name) for name in ("value", "tail", "after"))))
    pieces = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
              .select("row", "doc_id", F.xxhash64("text").alias("text_key"),
                      # explode() would first filter on the array's size, and so search every text twice
                      F.explode_outer(F.flatten(F.filter(F.array(none, *found), lambda a: a.isNotNull()))).alias("p"))
              .select("row", "doc_id", "text_key", "p.*").repartition("row"))
    order = Window.partitionBy("row", "kind").orderBy("i")
    return (pieces.withColumn("start", F.sum("length").over(order) - F.col("length"))
            .withColumn("before", F.lag("tail").over(order)).where("kind is null or value is not null")
            .withColumn("end", F.col("start") + F.length("value"))
            .select("row", "doc_id", "text_key", "kind", "start", "end", "value", "before", "after"))


def span_order(kinds: list[str]) -> Column:
    """Place of the column ``kind`` in ``kinds``, which breaks ties between spans that start together."""
    return F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))


def spans_per_document(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per document: row, doc_id, text_key, base and added spans.

    ``spans`` is as ``find_spans`` returns it, with a boolean ``added``.  Added
    spans that overlap a base span, or an earlier added one, are left out.  Both
    results are arrays of (start, place, kind, end), by start and the order of ``kinds``.
    """
    by_start = Window.partitionBy("row").orderBy("start", "end", span_order(kinds))
    base_end = F.when(~F.col("added"), F.col("end"))
    base_start = F.when(~F.col("added"), F.col("start"))
    reached = F.coalesce(F.max(base_end).over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = F.min(base_start).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.col("start") >= reached) & (ahead.isNull() | (F.col("end") <= ahead))
    span = F.struct("start", span_order(kinds).alias("place"), "kind", "end")
    # Rows of null kind have no place and take no part, but keep their document in the result.
    free = spans.withColumn("_clear", ~F.col("added") | clear).where("kind is null or _clear")
    added_end = F.when(F.col("added"), F.col("end"))
    earlier = F.coalesce(F.max(added_end).over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kept = free.withColumn("_earlier", earlier).where("kind is null or not added or start >= _earlier")
    return kept.groupBy("row", "doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.when(~F.col("added") & F.col("kind").isNotNull(), span))).alias("base"),
        F.sort_array(F.collect_list(F.when(F.col("added") & F.col("kind").isNotNull(), span))).alias("added"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
