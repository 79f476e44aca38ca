"""Secret scan: fixed patterns, and strings of high Shannon entropy.

Besides assignments, access keys and long hex strings, every unbroken string of
20 or more key characters is a candidate.  A window of 20 characters slides over
it; its entropy follows from the counts of its characters, and each step changes
two counts.  A string is reported if a window exceeds the limit of its character
class and no allow-listed form explains it.  Links are taken apart: each long part of
the path or query is judged on its own, so a token is found and the rest of its link
stays.  Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocyte.llm.spans import count_kind, find_spans, span_text, spans_per_document
from geocyte.operators.joins import join_dimension
from geocyte.session import state_root

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)""")
WINDOW = 20
PIECE = 60  # characters of a long string that are looked through at once
_PART = "A-Za-z0-9+_.=-"
_HOST = r"(?://)?(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,6}"
# A link's host with the short parts that follow, or a whole string; after a host, one part or its slashes at a time.
RANDOM = (rf"(?<![/{_PART}])(?:{_HOST}/(?:[{_PART}]{{0,{WINDOW - 1}}}+/)*+|[/{_PART}]{{{WINDOW},}}+)"
          rf"|(?!\A)\G(?:/++|[{_PART}]++)")

# Least entropy, in bits per character, of a window of each character class.
# 20 different characters have 4.32; words and file names stay well below.
CLASSES = {
    r"^[0-9]+$": 9.0,
    r"^[0-9a-fA-F-]+$": 3.0,
    r"^[A-Za-z]?[a-z._-]+$|^[A-Z._-]+$": 4.2,
    r"^[A-Za-z._/-]+$": 4.1,
    r"": 3.6,
}
# Repeated groups are possessive: Java's matcher would otherwise recurse once per repeat and overflow on long strings.
# Forms that look random but are public: UUIDs, dotted names and paths, digests of packages, examples.
ALLOWED = [
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    rf"^{_HOST}(?:/|$)",
    r"^/{0,2}(?:[A-Za-z0-9_.-]{1,16}+/){2,}+[A-Za-z0-9_.-]{0,16}$",
    r"(?i)^sha(1|256|384|512)[-=]",
    r"(?i)example|sample|placeholder|changeme|your[_-]|x{6}|0123456789|abcdefgh",
]
# Parts of a link that are words and numbers, such as titles, file names and parameters.
_WORD = "(?:[A-Za-z]?[a-z]{0,24}[0-9]{0,12}|[A-Z]{1,12}|[0-9]{1,5}[a-z]{1,3}|[0-9]{1,5}x[0-9]{1,5}|[A-Za-z0-9]{1,3})"
LINK_WORDS = rf"^(?:{_WORD}[+_.=-]++)++{_WORD}$"


def window_pieces(value: Column, width: int = WINDOW) -> Column:
    """A string in short pieces that overlap by all but one character of a window; none if it is shorter than that.

    Finding a character takes longer the farther it stands in its string, so a
    long string is not looked through as a whole.
    """
    # Each match takes PIECE characters, and looks ahead to the end of the last window that begins in them.
    return F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{{width},{PIECE + width - 1}}})).{{1,{PIECE}}}"), F.lit(1))


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy of any ``width`` consecutive characters, in bits; 0 for shorter strings."""
    return F.coalesce(F.array_max(F.transform(window_pieces(value, width), lambda p: _piece_entropy(p, width))), F.lit(0.0))


def _piece_entropy(value: Column, width: int) -> Column:
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def step(state: Column, i: Column) -> Column:
        inside = F.substring(value, F.greatest(i - width, F.lit(1)), F.least(i - 1, F.lit(width)))
        new, old = F.substring(value, i, F.lit(1)), F.substring(value, i - width, F.lit(1))
        n_new = F.length(inside) - F.length(F.replace(inside, new, F.lit("")))
        n_old = F.length(inside) - F.length(F.replace(inside, old, F.lit("")))
        gained = weight(n_new + 1) - weight(n_new)
        lost = F.when(i > width, weight(n_old) - weight(n_old - 1)).otherwise(F.lit(0.0))
        total = state["total"] + F.when((i > width) & (new == old), F.lit(0.0)).otherwise(gained - lost)
        bits = F.when(i >= width, F.log2(F.lit(float(width))) - total / width).otherwise(F.lit(0.0))
        return F.struct(total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    return F.aggregate(F.sequence(F.lit(1), F.length(value)), F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best")),
                       step, lambda state: state["best"])


def _looks_random(value: Column, before: Column) -> Column:
    limit = F.lit(None).cast("double")
    for form, least in reversed(CLASSES.items()):
        limit = F.when(value.rlike(form), F.lit(least)).otherwise(limit)
    allowed = F.coalesce(before.rlike("(?:[/?&]|&amp;)$"), F.lit(False)) & value.rlike(LINK_WORDS)
    for form in ALLOWED:
        allowed = allowed | value.rlike(form)
    # The search ends with the first piece above the limit, which is worked out once.
    above = F.transform(F.array(limit), lambda least: F.exists(
        window_pieces(value), lambda piece: _piece_entropy(piece, WINDOW) >= least))
    return ~allowed & above[0]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text.

    ``docs`` needs doc_id and text.  Returns one row per row of ``docs``: row,
    doc_id, text_key (a hash of the text), base and added (arrays of start, place,
    kind, end in code points), in text order.  Base spans are assignments with a
    value of 6 or more characters, AKIA keys of 20 or more and lower-case hex
    strings of 24 or more; added ones are random-looking strings that overlap no
    base span.  A null or empty text has none.
    """
    text = F.col("text")
    spans = find_spans(docs, {
        "assign": (ASSIGN, (text.contains("=") | text.contains(":")) & text.rlike(r"(?i)passw|secret|token|api_?key")),
        "access": (r"AKIA[A-Z0-9]{16,}+", text.contains("AKIA")),
        "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", text.rlike(r"(?<![0-9a-f])[0-9a-f]{24}")),
        "entropy": (RANDOM, text.rlike(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20}")),
    })
    kept = (F.when(F.col("kind") == "assign", F.length(F.regexp_extract("value", ASSIGN, 1)) >= 6)
            .when(F.col("kind") == "entropy", _looks_random(F.col("value"), F.col("before"))).otherwise(F.lit(True)))
    return spans_per_document(spans.where(kept).withColumn("added", F.coalesce(F.col("kind") == "entropy", F.lit(False))), KINDS)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts of base spans per kind, their digest, and all spans as text, per document."""
    found = find_secrets(docs)
    return found.select(
        "doc_id", *(count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.sort_array(F.concat("base", "added"))).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, if present, follows."""
    state_root(docs.sparkSession)
    found = (find_secrets(docs).select(F.xxhash64("doc_id", "text_key").alias("_key"),
                                       F.sort_array(F.concat("base", "added")).alias("_spans"))
             .where(F.size("_spans") > 0).dropDuplicates(["_key"]).checkpoint(eager=True))
    joined = join_dimension(docs.withColumn("_key", F.xxhash64(F.col("doc_id").cast("bigint"), F.xxhash64("text"))),
                            found, "_key", "left")
    # Spans of different kinds may overlap: each starts anew where the ones before it have ended.
    parts = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at")), lambda s, x: F.struct(
        F.when(x["end"] <= s["at"], s["out"]).when(x["start"] < s["at"], s["out"]).otherwise(F.concat(
            s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit(mark))).alias("out"),
        F.greatest(s["at"], x["end"]).alias("at")),
        lambda s: F.concat(s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    changed = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(parts))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text").cast("bigint")))
    return changed.select(*docs.columns)
