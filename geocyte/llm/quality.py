"""Quality rules whose cutoffs are chosen with a bound on wrongly rejected documents.

Fixed rules reject texts that are too short or mostly repeat themselves.  Beyond
those, each measure gets a cutoff per stratum (language) from labelled holdouts:
a cutoff is allowed only if an exact binomial test shows that it rejects less
than a stated share of the good documents.  A measure's cutoffs are tested from
the laxest on, up to the first that fails, which needs no correction among
them; the strata and measures share the error probability (Bonferroni), and the
measures of a stratum share its allowed rate, so all the guarantees hold
together.  A stratum with too few labels gets no cutoffs and loses nothing.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocyte.llm.arrow_groups import text_slices
from geocyte.llm.words import span_hashes, windows, word_bounds
from geocyte.operators.joins import join_dimension
from geocyte.session import state_root

# A document whose measure is above the cutoff is rejected; the laxest cutoff comes first.
CUTOFFS = {
    "symbols_per_word": [1.0, 0.5, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02],
    "repeated_line_share": [0.7, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeated_word_share": [0.4, 0.3, 0.2, 0.15, 0.1],
    "characters_per_word": [20.0, 15.0, 12.0, 10.0, 8.0],
}
MAX_FALSE_REJECTION, ERROR = 0.05, 0.05

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = b" \t\n\x0b\x0c\r"


def text_measures(raw: bytes | None) -> tuple[int, int, int, int, int, int]:
    """(words, their characters, symbols, lines with a word, lines equal to an earlier one,
    words in three-word windows that occur twice or more) of a UTF-8 text."""
    if not raw:
        return 0, 0, 0, 0, 0, 0
    text = np.frombuffer(raw, dtype=np.uint8)
    starts, ends = word_bounds(text)
    characters = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
    triples = windows(span_hashes(text, starts, ends), 3)
    ordered = np.sort(triples)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(starts), dtype=bool)
    if len(twice):
        repeated = np.flatnonzero(np.isin(triples, twice))
        for k in range(3):
            covered[repeated + k] = True
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACE)]
    return (len(starts), int((characters[ends] - characters[starts]).sum()), int(_SYMBOL[text].sum()),
            len(lines), len(lines) - len(set(lines)), int(covered.sum()))


def measure(docs: DataFrame) -> DataFrame:
    """The counts of ``text_measures`` per row: doc_id, lang, n_words, word_chars, n_symbols, n_lines, ..."""
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            counts = np.array([text_measures(t) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), *map(pa.array, counts.T)], ["doc_id", "lang", *names])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), "text").mapInArrow(
        run, "doc_id bigint, lang string, " + ", ".join(f"{n} bigint" for n in names))


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "characters_per_word": F.col("word_chars") / words,
    }


def binomial_tail(rejected: int, n: int, rate: float) -> float:
    """Probability of at most ``rejected`` hits in ``n`` trials of chance ``rate``."""
    if rejected >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            + k * math.log(rate) + (n - k) * math.log1p(-rate) for k in range(rejected + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error: float = ERROR) -> dict[str, dict[str, float]]:
    """Per stratum and measure, the strictest cutoff that is shown to be safe.

    ``labels`` holds (doc_id, quality): 1 for good documents.  All of them are
    counted on the executors; the driver gets a count per stratum and cutoff,
    for strata with enough labels to pass any test.
    """
    rate = max_false_rejection / len(CUTOFFS)
    good = measured.where("n_words >= 50 and 100 * n_repeat_words <= 50 * n_words").join(
        labels.where("quality = 1").select(F.col("doc_id").cast("bigint")).distinct(), "doc_id")
    over = [F.sum((value > cutoff).cast("bigint")).alias(f"{name} {cutoff}")
            for name, value in _shares().items() for cutoff in CUTOFFS[name]]
    counted = (good.groupBy(F.coalesce("lang", F.lit("")).alias("stratum"))
               .agg(F.count(F.lit(1)).alias("n"), *over)
               .where(F.col("n") >= math.ceil(math.log(error / len(CUTOFFS)) / math.log1p(-rate))).collect())
    allowed = error / (len(CUTOFFS) * max(1, len(counted)))
    return {row["stratum"]: {
        name: safe[-1] for name, cutoffs in CUTOFFS.items()
        if (safe := list(itertools.takewhile(
            # At the allowed rate or above it, no test can pass.
            lambda c, name=name, row=row: row[f"{name} {c}"] < rate * row["n"] and binomial_tail(row[f"{name} {c}"], row["n"], rate) <= allowed, cutoffs)))
    } for row in counted}


def quality_verdicts(docs: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                     error: float = ERROR) -> DataFrame:
    """Measures and verdict per document.

    ``docs`` needs doc_id, text and lang; ``labels`` doc_id and quality.  Returns
    one row per row of ``docs``: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (fewer than 50 words, or over half of
    them in repeated three-word windows), failed_measures and kept.  A null or
    empty text has no words and fails.  Documents of a null or unlabelled language
    are judged by the fixed rules unless the null stratum has labels of its own.
    """
    state_root(docs.sparkSession)
    measured = measure(docs).checkpoint(eager=True)
    chosen = choose_cutoffs(measured, labels, max_false_rejection, error)
    rows = [(stratum, *(cutoffs.get(name) for name in CUTOFFS)) for stratum, cutoffs in chosen.items()]
    limits = docs.sparkSession.createDataFrame(
        rows, "stratum string, " + ", ".join(f"max_{name} double" for name in CUTOFFS))
    judged = join_dimension(measured.withColumn("stratum", F.coalesce("lang", F.lit(""))), limits, "stratum", "left")
    failed = F.filter(F.array(*[F.when(value > F.col(f"max_{name}"), F.lit(name)) for name, value in _shares().items()]),
                      lambda name: name.isNotNull())
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        failed.alias("failed_measures"), (~base & (F.size(failed) == 0)).alias("kept"))
