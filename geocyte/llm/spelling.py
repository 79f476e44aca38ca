"""Group spelling variants: link every rare word to a much commoner one that differs by one character.

Every word generates the words that one deletion or one replacement would make of
it, and looks them up in Bloom filters of the vocabulary, one per word length, that
every task holds.  Only hits are shuffled: as pairs of hashes, they are joined to the
vocabulary, where the words themselves are compared and false hits fall out.  An
insertion is the other word's deletion, so it needs no edits of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocyte.llm.arrow_groups import text_slices
from geocyte.llm.words import mix
from geocyte.operators.joins import join_dimension
from geocyte.session import state_root

# Letters of a word, after A-Z is read as a-z.
FIRST_LETTER, LAST_LETTER = "À", "ÿ"
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(ord(FIRST_LETTER), ord(LAST_LETTER) + 1)], dtype=np.uint64)
WORD = re.compile(f"[a-z{FIRST_LETTER}-{LAST_LETTER}]+")
_PART = 1 << 20  # characters whose words are listed at once
_COUNTED = 200_000  # different words that a task counts before it passes them on

MIN_LENGTH, MIN_COUNT, TIMES_COMMONER = 6, 5, 5
BITS_PER_WORD = 32
MAX_FILTER_BYTES = 32 * 1024 * 1024  # of all filters; with more words, more hits are false, and the join removes them


def words_of(text: str) -> Iterator[list[str]]:
    """The words of a lower-cased text, a part of the text at a time."""
    at = 0
    while at < len(text):
        end = at + _PART
        while end < len(text) and WORD.match(text, end):
            end += 1
        yield WORD.findall(text, at, end)
        at = end


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: words of the column ``text``, of so many letters and occurrences at least.

    A word is a run of a-z and the letters from U+00C0 to U+00FF; only A-Z counts
    as lower case.  A null text has none.  Tasks count before words are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = {word: n for word, n in counts.items() if len(word) >= min_length}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for _, texts in text_slices(batches):
            for text in texts:
                for words in words_of((text or b"").lower().decode("utf-8")):
                    counts.update(words)
                if len(counts) > _COUNTED:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _factors(length: int) -> np.ndarray:
    return mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and code points (one row per word) of the words of each length."""
    lengths = np.array(list(map(len, words)))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        text = "".join(words[i] for i in at)
        yield at, np.frombuffer(text.encode("utf-32-le"), dtype="<u4").reshape(-1, length).astype(np.uint64)


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    return mix((codes * _factors(codes.shape[1])).sum(axis=1, dtype=np.uint64))


def edit_hashes(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words that one edit makes of each row: (their length, row, hash).

    All deletions, and replacements by a letter of a higher code point: the other
    way round, the other word makes the edit.
    """
    size = codes.shape[1]
    factors, rows = _factors(size), np.arange(len(codes))
    terms = codes * factors
    whole = terms.sum(axis=1, dtype=np.uint64)
    # Without position i, the code points behind it move up by one.
    before, behind = np.zeros(len(codes), dtype=np.uint64), (codes[:, 1:] * factors[:-1]).sum(axis=1, dtype=np.uint64)
    for i in range(size):
        # Deleting either of two equal neighbours makes the same word.
        new = slice(None) if i == 0 else codes[:, i] != codes[:, i - 1]
        yield size - 1, rows[new], mix(before + behind)[new]
        before = before + terms[:, i]
        if i + 1 < size:
            behind = behind - codes[:, i + 1] * factors[i]
        row, letter = np.nonzero(LETTERS > codes[:, i, None])
        yield size, row, mix(whole[row] + (LETTERS[letter] - codes[row, i]) * factors[i])


class LengthFilters:
    """Blocked Bloom filters, one per word length: a word sets four bits of one block of 64."""

    def __init__(self, words_per_length: dict[int, int], bits_per_word: int = BITS_PER_WORD, max_bytes: int = MAX_FILTER_BYTES):
        bits = min(bits_per_word, 8 * max_bytes / max(1, sum(words_per_length.values())))
        self._shards, first = {}, 0
        for length, n in sorted(words_per_length.items()):
            blocks = max(1, int(n * bits / 64))
            self._shards[length] = (first, blocks)
            first += blocks
        self.blocks = np.zeros(first, dtype=np.uint64)

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of each hash of a word length that has a filter."""
        first, blocks = self._shards[length]
        bits = np.zeros(len(hashes), dtype=np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        return first + ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if length not in self._shards:
            return np.zeros(len(hashes), dtype=bool)
        block, bits = self.places(length, hashes)
        return self.blocks[block] & bits == bits


def _hashed(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.zeros(batch.num_rows, dtype=np.uint64)
            for at, codes in by_length(batch.column("word").to_pylist()):
                hashes[at] = word_hashes(codes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.view(np.int64))], ["word", "n", "key"])

    return words.select("word", "n").mapInArrow(run, "word string, n bigint, key bigint")


def _filters(hashed: DataFrame) -> LengthFilters:
    """The filters of a vocabulary.  The driver gets one number per block, MAX_FILTER_BYTES in all."""
    per_length = {r["size"]: r["count"] for r in hashed.groupBy(F.length("word").alias("size")).count().collect()}
    filters = LengthFilters(per_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, keys = batch.column("size").to_numpy(), batch.column("key").to_numpy().view(np.uint64)
            for length in np.unique(lengths):
                block, bits = filters.places(int(length), keys[lengths == length])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = hashed.select(F.length("word").alias("size"), "key").mapInArrow(run, "block bigint, bits bigint").groupBy(
        "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy().view(np.uint64)
    return filters


def near_words(hashed: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter: (word, n, near, near_n), both ways."""
    filters = hashed.sparkSession.sparkContext.broadcast(_filters(hashed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for at, codes in by_length(batch.column("word").to_pylist()):
                for length, row, hashes in edit_hashes(codes):
                    hit = filters.value.may_hold(length, hashes)
                    if hit.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys[at[row[hit]]]), pa.array(hashes[hit].view(np.int64))], ["key", "near_key"])

    hits = hashed.select("word", "key").mapInArrow(run, "key bigint, near_key bigint")
    others = hashed.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = hits.join(others, "near_key").join(hashed, "key").where(F.levenshtein("word", "near", 1) == 1)
    ways = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form of every word that has one.

    Each round doubles the steps taken, and a form is several times commoner than
    its word, so few rounds reach the end.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint(eager=True)
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = join_dimension(roots, further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")).checkpoint(eager=True)
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times_commoner: int = TIMES_COMMONER) -> DataFrame:
    """The common form of every word.

    ``words`` holds each word once, with its count ``n``; null words are left out.
    Two words are near if they differ by one inserted, deleted or replaced letter.
    Returns a row per word: word, form (its near word of largest n, the first in
    code-point order among equals, if that n is ``times_commoner`` times the word's;
    else null), root (the last word reached over forms, or the word itself), n,
    n_near (near words) and form_n.
    """
    state_root(words.sparkSession)
    hashed = _hashed(words.where("word is not null")).checkpoint(eager=True)
    best = near_words(hashed).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("_best"))
    found = (hashed.join(best, "word", "left")
             .withColumn("_is_form", -F.col("_best.order") >= times_commoner * F.col("n"))
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("_is_form"), F.col("_best.near")).alias("form"),
                     F.when(F.col("_is_form"), -F.col("_best.order")).alias("form_n")).checkpoint(eager=True))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
