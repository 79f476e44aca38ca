"""Mix sources to target weights by fitting each source's documents to a word budget.

Every source gets a share of all words by weight, at most ``max_repeats`` times
its own size.  Whole passes over a source come first.  The budget that is left,
less than one pass, is filled from the source's counts of documents by exact
size: first the same fraction of every size, then by a bounded knapsack over the
remaining counts, in coarser units while the budget is large.  The result may end
below or above the budget, whichever is nearer, and documents are repeated up to
the limit where one more copy of each does not meet it.  Which documents of a
size are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocyte.operators.joins import join_dimension
from geocyte.operators.ranking import number_rows
from geocyte.session import state_root

MAX_REPEATS = 3
KNAPSACK_WORDS = 100_000  # the largest budget that the knapsack fills by the word
_LEAST_UNITS = 200  # a document is filled in by units of several words if it has so many of them
_HASH_BITS = 16


def word_count(text: str) -> Column:
    """Number of words of a text column; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"), F.lit(0).cast("bigint"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` to (source, source_size).

    Weights repeat over the sources in code-point order, null last.  All targets
    add up to all sizes; what a source cannot take is shared again by weight.
    Only sums come to the driver.
    """
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = ranked.withColumn("_weight", weight).drop("_rank").checkpoint(eager=True)
    cap, total = F.col("source_size") * max_repeats, weighed.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level > before:
        full = cap <= F.col("_weight") * level
        row = weighed.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("_weight")))).first()
        before, level = level, (total - (row[0] or 0)) / row[1] if row[1] else level
    return weighed.withColumn("target", F.least(cap.cast("double"), F.col("_weight") * F.lit(float(level)))).drop("_weight")


def knapsack(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size to take so that their sum is the largest that fits ``room`` (a bounded knapsack)."""
    taken = [0] * len(sizes)
    room = min(room, sum(s * c for s, c in zip(sizes, counts, strict=True)))
    # Bit w of ``reached`` says whether w words can be made of the bundles so far.
    reached, bundles, mask = 1, [], (1 << (room + 1)) - 1
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free, size = min(counts[i], room // sizes[i]), 1
        while free > 0 and not reached >> room & 1:
            size = min(size, free)
            bundles.append((i, size, reached))
            reached |= (reached << size * sizes[i]) & mask
            free, size = free - size, size * 2
    words = reached.bit_length() - 1
    for i, n, before in reversed(bundles):
        if not before >> words & 1:
            taken[i] += n
            words -= n * sizes[i]
    return taken


def fit_budget(sizes: list[int], counts: list[int], budget: int, knapsack_words: int = KNAPSACK_WORDS,
               even: bool = True) -> list[int]:
    """How many documents of each size to take so that their words come nearest to ``budget`` from below.

    ``sizes`` are distinct and positive.  Unless ``even`` is false, the same
    fraction of every size is taken first.  What is left of the budget is filled by
    a knapsack: in whole words once they are at most ``knapsack_words``, before that
    in units of several words, for documents so large that rounding hardly matters.
    """
    total = sum(s * c for s, c in zip(sizes, counts, strict=True))
    taken = [c * budget // total if even else 0 for c in counts] if total > budget else list(counts)
    left = budget - sum(s * t for s, t in zip(sizes, taken, strict=True))

    def take(more: list[int]) -> int:
        taken[:] = [t + m for t, m in zip(taken, more, strict=True)]
        return left - sum(s * m for s, m in zip(sizes, more, strict=True))

    unit = -(-left // knapsack_words)
    while unit > 1:
        large = [s >= _LEAST_UNITS * unit for s in sizes]
        before, left = left, take(knapsack([-(-s // unit) for s in sizes], [
            (c - t) * fits for c, t, fits in zip(counts, taken, large, strict=True)], left // unit))
        unit = -(-left // knapsack_words) if left < before else 1
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if left <= knapsack_words:
            break
        more = min(counts[i] - taken[i], left // sizes[i])
        taken[i], left = taken[i] + more, left - more * sizes[i]
    if left <= knapsack_words:
        left = take(knapsack(sizes, [c - t for c, t in zip(counts, taken, strict=True)], left))
    return taken


def fit_nearest(sizes: list[int], counts: list[int], budget: int, repeats: int = 1) -> list[int]:
    """How many copies of each size to take so that their words come nearest to ``budget``, from below or above.

    A document may be taken up to ``repeats`` times.  Of equally near choices, the
    one with fewer repeats and an even share of all sizes wins.  The nearest of all
    choices is found up to the rounding of ``fit_budget``.
    """
    best, missed = [0] * len(sizes), budget
    for even, times in dict.fromkeys([(True, 1), (True, repeats), (False, 1), (False, repeats)]):
        copies = [c * times for c in counts]
        total = sum(s * c for s, c in zip(sizes, copies, strict=True))
        below = fit_budget(sizes, copies, budget, even=even)
        # What is left out fits its own budget from below, so what is taken ends above.
        left_out = fit_budget(sizes, copies, max(0, total - budget), even=even)
        for taken in (below, [c - n for c, n in zip(copies, left_out, strict=True)]):
            off = abs(budget - sum(s * t for s, t in zip(sizes, taken, strict=True)))
            if off < missed:
                best, missed = taken, off
        if not missed:
            break
    return best


def _extra_by_size(histogram: DataFrame) -> DataFrame:
    """Copies that fill the rest of a source's budget: (source_key, size, each, extra).

    Every document of a size gets ``each`` copies, and ``extra`` of them one more.
    """
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        copies = fit_nearest(group["size"].tolist(), group["n"].tolist(), int(group["rest"].iloc[0]), int(group["repeats"].iloc[0]))
        return group[["source_key", "size"]].assign(each=copies // group["n"], extra=copies % group["n"])

    return histogram.groupBy("source_key").applyInPandas(fit, "source_key string, size bigint, each int, extra bigint")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, text and source.  Returns one row per row of ``docs``:
    doc_id, source, size (words; a null text has none), source_size, target (of
    its source) and copies (0 to ``max_repeats``).  A source that is null is a
    source of its own.  Rows that repeat a doc_id and text are taken or left as
    the seeded hash falls for each.  Documents without words get no extra copy.
    """
    state_root(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    light = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), word_count("text").alias("size")
                        ).withColumn("source_key", key).checkpoint(eager=True)
    targets = source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = (targets.withColumn("source_key", key).drop("source").withColumn("passes", passes)
               .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("bigint"))
               .checkpoint(eager=True))
    histogram = light.where("size > 0").groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n"))
    rests = targets.where("rest > 0").select("source_key", "rest", (F.lit(max_repeats) - F.col("passes")).alias("repeats"))
    extra = _extra_by_size(join_dimension(histogram, rests, "source_key")).where("each > 0 or extra > 0").checkpoint(eager=True)

    # The first ``extra`` documents of a size by hash: whole hash ranges first, then a rank inside one range.
    place = light.withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "_range", F.shiftright("_hash", 64 - _HASH_BITS))
    group = ["source_key", "size"]
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (join_dimension(place.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n")), extra, group)
              .withColumn("_open", F.col("extra") - F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .where("each > 0 or _open > 0").select(*group, "_range", "_n", "_open", "each"))
    located = place.join(ranges, [*group, "_range"], "left")
    inside = Window.partitionBy(*group, "_range").orderBy("_hash", "doc_id")
    ranked = located.withColumn("_extra", F.when(F.col("_open").isNull(), 0).when(F.col("_open") >= F.col("_n"), 1)
                                .when(F.row_number().over(inside) <= F.col("_open"), 1).otherwise(0))
    return join_dimension(ranked, targets, "source_key").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("passes") + F.coalesce("each", F.lit(0)) + F.col("_extra")).alias("copies"))
