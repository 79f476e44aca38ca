"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Every text becomes the set of its word shingles and a signature of 32
   MinHash values of 16 bits.  Documents with equal sets form one class.
2. Two sets of similarity s differ in about (1 - s) * 32 signature positions.
   A signature is split into 8 chunks of 4 positions.  Signatures that differ in
   at most 14 positions have, by the pigeonhole principle, one of the first seven
   chunks with at most one difference or an equal last chunk: seven ones and one
   zero leave room for exactly 14 differences.  So each signature is filed under
   29 keys (each chunk of the first seven without one of its positions, and the
   last chunk whole), and every pair within the distance meets under some key.
3. Within a key the signatures are compared and linked to a spanning forest, so
   a key with n members gives at most n - 1 links.  The forest's components are
   the groups in which a pair can be similar.
4. The texts of those groups are compared exactly, again as a spanning forest.

A pair of similarity 0.8 differs in more than 14 positions with probability
0.0006, a pair of 0.85 with 0.00001.

A group of texts too large for one task is first compared with one of its members.
All texts that match it are connected already, so only the others need to meet the
whole group, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocyte.llm.arrow_groups import text_slices, whole_groups
from geocyte.llm.components import connected_components
from geocyte.llm.words import mix, shingle_set
from geocyte.operators.joins import join_dimension
from geocyte.session import state_root

POSITIONS, CHUNK, DISTANCE = 32, 4, 14
_SEEDS = mix(np.arange(1, 2 * POSITIONS + 1, dtype=np.uint64))
_FACTORS, _TERMS = _SEEDS[:POSITIONS] | np.uint64(1), _SEEDS[POSITIONS:]

# The most that one task compares at once: signatures under one key, bytes of text in one group.
MAX_SIGNATURES = 50_000
MAX_TEXT_BYTES = 32 * 1024 * 1024


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The signature of a set of hashes: 32 values of 16 bits."""
    low = np.full(POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at: at + 4096, None] * _FACTORS + _TERMS
        np.minimum(low, part.min(axis=0), out=low)
    return (mix(low) >> np.uint64(48)).astype("<u2")


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, set_key (equal for equal sets) and the signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sets = [shingle_set(text, shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([minhash(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_key binary, signature binary")


def chunk_keys(signature: str) -> Column:
    """The keys under which a signature is filed: what is left of a chunk after its allowed error."""
    keys, width = [], 2 * CHUNK
    for chunk in range(POSITIONS // CHUNK):
        first = chunk * width + 1
        if chunk == POSITIONS // CHUNK - 1:
            keys.append(F.xxhash64(F.lit(chunk), F.substring(signature, first, width)))
            continue
        for left_out in range(CHUNK):
            keys.append(F.xxhash64(
                F.lit(chunk * CHUNK + left_out), F.substring(signature, first, 2 * left_out),
                F.substring(signature, first + 2 * left_out + 2, width - 2 * left_out - 2)))
    return F.array(*keys)


def in_tasks(rows: DataFrame, group: str, load: Column, most: int) -> DataFrame:
    """Rename ``group`` to ``task``, cutting groups whose summed load is over ``most``.

    A larger group is dealt into blocks of half that load, and a task gets two
    blocks; every two rows of a group meet in some task.
    """
    large = (rows.groupBy(group).agg(F.sum(load).alias("_load")).where(F.col("_load") > most)
             .select(group, F.ceil(F.col("_load") * 2 / most).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)))
    tasks = F.when(F.col("_blocks").isNull(), F.array(F.col(group))).otherwise(pairs)
    return join_dimension(rows, large, group, "left").withColumn("task", F.explode(tasks)).drop(group, "_blocks")


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join each of n items to its component; ``near(i, rest)`` marks those of rest that i links with."""
    rest, reached = np.arange(n), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        item = reached.pop()
        hit = near(item, rest)
        found = rest[hit]
        if len(found):
            yield from ((int(other), int(item)) for other in found)
            reached.extend(found)
            rest = rest[~hit]


def _links(rows: DataFrame, forest: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Spanning links ``(a, b)`` of every task's rows, by document id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, "task"):
            ids, a, b = table.column("doc_id").to_numpy(), [], []
            for g in np.flatnonzero(np.diff(borders) > 1):
                first = borders[g]
                for i, j in forest(table.slice(first, borders[g + 1] - first)):
                    a.append(ids[first + i])
                    b.append(ids[first + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a bigint, b bigint")


def _close_signatures(group: pa.Table) -> Iterator[tuple[int, int]]:
    values = np.frombuffer(b"".join(group.column("brief").to_pylist()), dtype=np.uint8).reshape(-1, POSITIONS)
    return spanning_links(len(values), lambda i, rest: (values[rest] != values[i]).sum(axis=1) <= DISTANCE)


def _similar_texts(group: pa.Table, shingle_words: int, percent: int) -> Iterator[tuple[int, int]]:
    sets = [shingle_set(text, shingle_words) for text in group.column("text").cast(pa.binary()).to_pylist()]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(values), dtype=np.int64)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = codes[starts[i]: starts[i] + sizes[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], starts)[rest]
        mark[own] = 0
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    return spanning_links(len(sets), near)


def match_first(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compare every text of a group with the group's document of id ``root``: (doc_id, root, text_key, near)."""
    first = texts.where("doc_id = root").groupBy("root").agg(F.min("text").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = None, np.empty(0)
        for part, rows in text_slices(batches):
            near = []
            for text, other in zip(rows, part.column("first").cast(pa.binary()).to_pylist(), strict=True):
                if other != known:
                    known, own = other, shingle_set(other, shingle_words)
                found = shingle_set(text, shingle_words)
                shared = len(np.intersect1d(own, found, assume_unique=True))
                near.append(100 * shared >= percent * (len(own) + len(found) - shared))
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(near)], ["doc_id", "root", "text_key", "near"])

    return join_dimension(texts, first, "root").select("doc_id", "root", F.xxhash64("text").alias("text_key"), "text", "first").mapInArrow(
        run, "doc_id bigint, root bigint, text_key bigint, near boolean")


def meet_group(texts: DataFrame, most: int) -> DataFrame:
    """Deal groups into tasks of (doc_id, text) in which every text marked ``other`` meets its whole group.

    The group is cut into blocks of at most half of ``most`` bytes, and so are its
    others; a task gets a block of each.
    """
    size = F.octet_length("text")
    blocks = texts.groupBy("root").agg(*(F.ceil(F.sum(load) * 2 / most).cast("int").alias(name) for name, load in (
        ("_all", size), ("_others", F.when(F.col("other"), size).otherwise(0))))).where("_others > 0")
    row = F.xxhash64("doc_id", "text")
    own, among = F.pmod(row, F.col("_all")), F.pmod(row, F.col("_others"))

    def every(n: str, task) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(n) - 1), task)

    with_others = every("_others", lambda i: F.xxhash64("root", i.cast("bigint"), own.cast("bigint")))
    with_all = every("_all", lambda i: F.xxhash64("root", among.cast("bigint"), i.cast("bigint")))
    tasks = F.when(F.col("other"), F.array_union(with_others, with_all)).otherwise(with_others)
    return join_dimension(texts, blocks, "root").select("doc_id", "text", F.explode(tasks).alias("task"))


def _similar(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Spanning links ``(a, b)`` between the similar texts of each group ``root``."""
    def compare(tasks: DataFrame) -> DataFrame:
        return _links(tasks, lambda group: _similar_texts(group, shingle_words, percent))

    large = texts.groupBy("root").agg(F.sum(F.octet_length("text")).alias("_load")).where(
        F.col("_load") > MAX_TEXT_BYTES).select("root").checkpoint(eager=True)
    small = join_dimension(texts, large, "root", "left_anti").withColumnRenamed("root", "task")
    matched = match_first(join_dimension(texts, large, "root", "left_semi"), shingle_words, percent).checkpoint(eager=True)
    links = compare(small).unionByName(matched.where("near").select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    others = matched.where("not near").select("root").distinct().checkpoint(eager=True)
    if others.isEmpty():
        return links
    flags = matched.groupBy("doc_id", "text_key").agg((~F.max("near")).alias("other"))
    rest = join_dimension(texts, others, "root", "left_semi").withColumn("text_key", F.xxhash64("text"))
    return links.unionByName(compare(meet_group(rest.join(flags, ["doc_id", "text_key"]), MAX_TEXT_BYTES)))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= percent * union``.

    Needs the columns ``doc_id`` (integer) and ``text``; others are ignored.
    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, its own included) and kept (true for
    that one document).  A-Z counts as a-z.  A text of fewer words than a
    shingle is one shingle; a null text or one without words has no shingles
    and no links.  Rows that repeat a doc_id are one document, linked if any of
    them is; a row without doc_id is kept alone, with a null component.
    The signature distance suits ``percent`` of 80 or more.
    """
    state_root(docs.sparkSession)
    sets = signatures(docs, shingle_words).checkpoint(eager=True)
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"))
    # Kept on disk, so that Spark can split the join where one set has very many copies.
    classes = classes.checkpoint(eager=True)
    copies = filled.join(classes.select("set_key", "first"), "set_key").where("doc_id != first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))

    brief = F.concat(*[F.substring("signature", 2 * i + 1, 1) for i in range(POSITIONS)])
    filed = classes.select(F.col("first").alias("doc_id"), brief.alias("brief"),
                           F.explode(chunk_keys("signature")).alias("key"))
    close = _links(in_tasks(filed, "key", F.lit(1), MAX_SIGNATURES), _close_signatures)
    groups = connected_components(close)
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())

    texts = join_dimension(docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null"),
                           members.withColumnRenamed("node", "doc_id"), "doc_id")
    worded = texts.where(F.col("text").rlike(r"[^ \t-\r]"))
    similar = _similar(worded, shingle_words, percent)
    roots = connected_components(copies.unionByName(similar)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("root", "doc_id")
    return sets.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
