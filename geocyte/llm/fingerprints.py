"""Document fingerprints from closed syncmers.

A window of 80 bytes is an anchor if the smallest hash among its 73 inner
substrings of 8 bytes is the first or the last one.  Whether a window is an
anchor depends on its own bytes only, so two texts that share a passage share
that passage's anchors wherever it stands.  A fingerprint keeps all anchors of a
text with their positions.  Two texts match where neighbouring anchors of one
follow each other at the same distance in the other, so that a whole shared
passage has one offset, and a single hash that both have by chance does not count.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocyte.llm.arrow_groups import text_slices

INNER, WINDOW = 8, 80  # with fewer than 3 anchors in 100 bytes, a fingerprint takes less than a fifth of its text
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _scatter(h: np.ndarray) -> np.ndarray:
    h = h * _ODD
    return (h ^ (h >> np.uint64(32))) * _ODD


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and 32-bit hashes of a text's anchors, in order."""
    n = len(raw) - INNER + 1
    span = WINDOW - INNER
    if n <= span:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint32)
    inner = _scatter(np.ndarray(n, dtype="<u8", buffer=raw, strides=(1,)))
    least, width = inner, 1
    while width < span + 1:
        step = min(width, span + 1 - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    at = np.flatnonzero((least == inner[: n - span]) | (least == inner[span:]))
    whole = np.full(len(at), _ODD)
    for part in range(0, WINDOW, INNER):
        whole = _scatter(whole + inner[at + part])
    return at, (whole >> np.uint64(32)).astype(np.uint32)


# Each anchor's distance from the one before it (the first one's from the start) and its hash.
# Anchors are at most WINDOW - INNER + 1 bytes apart, so a byte holds the distance.
STEP = np.dtype([("distance", "u1"), ("hash", ">u4")])


def fingerprint(raw: bytes) -> np.ndarray:
    """All anchors of a text, in order; a text without an anchor is hashed whole, an empty one has none."""
    at, found = anchors(raw)
    if not len(found) and raw:
        at, found = np.zeros(1, dtype=np.int64), np.frombuffer(hashlib.blake2b(raw, digest_size=4).digest(), dtype=">u4")
    steps = np.empty(len(found), dtype=STEP)
    steps["distance"], steps["hash"] = np.diff(at, prepend=0), found
    return steps


def _links(steps: np.ndarray) -> np.ndarray:
    """A hash of each two neighbouring anchors and their distance."""
    hashes = steps["hash"].astype(np.uint64)
    return _scatter(_scatter(hashes[:-1] << np.uint64(32) | hashes[1:]) + steps["distance"][1:])


def _matched(links: np.ndarray, others: np.ndarray) -> int:
    """How many anchors belong to a link that the other text has too."""
    shared = np.isin(links, others)
    return int(np.count_nonzero(np.append(shared, False) | np.insert(shared, 0, False)))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors that two texts have in common (of all that either has); 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) == 1 or len(b) == 1:  # without a neighbour, the hash alone decides
        common = (np.isin(a["hash"], b["hash"]).sum() + np.isin(b["hash"], a["hash"]).sum()) / 2
    else:
        own, others = _links(a), _links(b)
        common = (_matched(own, others) + _matched(others, own)) / 2
    return float(common / (len(a) + len(b) - common))


def with_next_document(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of ascending doc_id: (range, is_guest, doc_id, text), sorted.

    Each range also gets the first document of the next range as its last row,
    marked as a guest, so the successor of every document follows it in the same
    task.  The last range's guest is the very first document.  The driver handles
    one id per range; the number of ranges follows the shuffle partitions.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").withColumn(
        "_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    inner = sorted({c for c in cuts if c > float("-inf")}) or [0.0]
    ranges = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="_id", outputCol="range")
    dealt = ranges.transform(rows)
    heads = sorted(tuple(r) for r in ranges.transform(rows.select("_id")).groupBy("range").agg(F.min("_id")).collect())
    guests = spark.createDataFrame(
        [(first, heads[i - 1][0]) for i, (_, first) in enumerate(heads)], "_id double, _before double")
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("is_guest")),
                     F.struct(F.col("_before").alias("range"), F.lit(True).alias("is_guest")))
    return (dealt.join(F.broadcast(guests), "_id", "left")  # one row per range
            .select("doc_id", "text", F.explode(places).alias("place")).where("place.range is not null")
            .select(F.col("place.range").cast("int").alias("range"), "place.is_guest", "doc_id", "text")
            .repartitionById(len(inner) + 1, "range").sortWithinPartitions("range", "is_guest", "doc_id", F.xxhash64("text")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both and the next document.

    The edited copy has the last half of the characters (rounded down) replaced
    by the first as many of the next document in ascending doc_id, or all it has;
    the first document follows the last.  Returns one row per row of ``docs``:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (0 to 1).  A null text counts as empty.  Rows that repeat a
    doc_id stand next to each other, ordered by a hash of their texts.
    """
    def compared(doc_id, raw: bytes, own: np.ndarray, following: bytes, other: np.ndarray) -> tuple:
        text = raw.decode("utf-8")
        half = len(text) // 2
        edited = (text[: len(text) - half] + following[: 4 * half].decode("utf-8", "ignore")[:half]).encode("utf-8")
        changed = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), base64.b64encode(own.tobytes()).decode(),
                base64.b64encode(changed.tobytes()).decode(), likeness(own, changed), likeness(own, other))

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *(
        (name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")),
        ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for part, texts in text_slices(batches):
            out = []
            for place, guest, doc_id, raw in zip(*(part.column(i).to_pylist() for i in range(3)), texts, strict=True):
                raw = raw or b""
                own = fingerprint(raw)
                if before and before[0] == place:
                    out.append(compared(*before[1:], raw, own))
                before = None if guest else (place, doc_id, raw, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), schema.types, strict=True)]
                if out else [pa.array([], kind) for kind in schema.types], schema=schema)

    return with_next_document(docs).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
