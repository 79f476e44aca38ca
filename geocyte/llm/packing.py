"""Pack tokenized documents into few sequences of fixed length.

Documents are encoded, ended by a mark, and cut where they are longer than a
sequence.  Which pieces share a sequence depends on their lengths only: the
driver plans it from the counts by length (see ``packing_plan``), and every
piece finds its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geocyte.llm.arrow_groups import text_slices
from geocyte.llm.bpe import byte_letters
from geocyte.llm.packing_plan import plan_sequences
from geocyte.operators.ranking import number_rows
from geocyte.session import state_root

CAPACITY = 2048
END_OF_DOCUMENT = 0
KEPT_WORDS, LONGEST_KEPT = 500_000, 64  # a worker keeps the ids of so many words, of so many bytes at most
SIGNS = b".,;:!?"
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").fullmatch  # a-z and letters up to U+00FF


class WordIds(dict):
    """Packed ids of words, encoded by the library when first met.

    Holds for vocabularies that drop white space and case: their tokens never reach
    over white space, so a text's ids are those of its words, and a sign behind a
    letter is a token of its own.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._library = Tokenizer.from_str(definition)
        self._library.no_padding()
        self._library.no_truncation()
        self._model, self._byte_letters = self._library.model, {byte: letter for letter, byte in byte_letters().items()}
        self._plain = functools.lru_cache(KEPT_WORDS)(self._encode)

    def _encode(self, word: bytes) -> bytes:
        if _LETTERS(word):  # nothing to normalize or split, which is most of the library's work
            letters = word.decode("utf-8").lower().encode("utf-8").decode("latin-1").translate(self._byte_letters)
            ids = [token.id for token in self._model.tokenize(letters)]
        else:
            ids = self._library.encode(word.decode("utf-8"), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > LONGEST_KEPT or b"<" in word:  # added tokens, such as <|endoftext|>, are told by case
            return self._encode(word)
        plain = word.lower()
        if plain[-1] in SIGNS and plain[-2:-1].isalpha():
            ids = self._plain(plain[:-1]) + self._plain(plain[-1:])
        else:
            ids = self._plain(plain)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as packed little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """The words of a vocabulary, kept by each worker process from task to task."""
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity``: doc_id, piece, start, length, ids.

    ``docs`` needs doc_id and text.  Each document ends with the id 0, so a null
    or empty text is one piece of length 1.  Pieces are numbered from 0 and
    start at ``start`` ids; only the last one may be shorter than ``capacity``.
    ``ids`` packs little-endian unsigned 32-bit integers.  ``tokenizer`` is a
    vocabulary file of the tokenizers library that drops white space and case, by default
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``; the driver reads it.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition.value)
        for part, texts in text_slices(batches):
            found = [words.of_text(text or b"") + end for text in texts]
            cuts = [range(0, len(ids), width) for ids in found]
            starts = [at // 4 for cut in cuts for at in cut]
            pieces = [ids[at: at + width] for ids, cut in zip(found, cuts, strict=True) for at in cut]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(np.repeat(np.arange(len(cuts)), list(map(len, cuts))))),
                pa.array([at // capacity for at in starts], pa.int32()), pa.array(starts, pa.int64()),
                pa.array([len(piece) // 4 for piece in pieces], pa.int64()), pa.array(pieces, pa.binary()),
            ], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and keeps its
    other columns.  Sequences have no gaps.  Repeated rows are packed each.  The
    driver handles one count per length, whatever the number of pieces.
    """
    spark = pieces.sparkSession
    state_root(spark)
    kept = pieces.checkpoint(eager=True)
    counts = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places: dict[int, list[tuple]] = {}
    for length, rank, sequence, _, offset, per_sequence in plan_sequences(counts, capacity):
        places.setdefault(length, []).append((rank, sequence, offset, per_sequence))
    plan = spark.createDataFrame(
        list(places.items()), "length bigint, _places array<struct<rank:bigint,sequence:bigint,offset:bigint,per:bigint>>")
    numbered = number_rows(kept, [F.col("doc_id"), F.col("piece")], "_rank", group_by=["length"])
    # Of a length's placements, in order of rank, the last one that has begun is the piece's.
    placed = numbered.join(F.broadcast(plan), "length").withColumn("_place", F.array_max(F.filter(
        "_places", lambda place: place["rank"] < F.col("_rank"))))
    nth = F.col("_rank") - 1 - F.col("_place.rank")
    return placed.select(
        *pieces.columns, (F.col("_place.sequence") + F.floor(nth / F.col("_place.per"))).alias("sequence_id"),
        (F.col("_place.offset") + nth % F.col("_place.per") * F.col("length")).alias("offset"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence: (sequence_id, ids), from the pieces that ``pack_pieces`` has placed."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(
        F.transform(in_order, lambda piece: F.hex(piece["ids"])), "")).alias("ids"))
