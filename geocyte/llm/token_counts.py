"""Token counts per section of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the document has, because
tokens can cross a border.  Here the document is encoded once, each token keeps
its character span, and the spans are joined to the sections' intervals.
A token that crosses a border counts for the section that holds its first
character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocyte.llm.arrow_groups import text_slices
from geocyte.llm.bpe import automaton, read_definition


def token_spans(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code-point spans of tokens, given a text's UTF-8 bytes and each token's byte length.

    Tokens that split one character each span that character.
    """
    chars = np.cumsum((text & 0xC0) != 0x80)
    ends = np.cumsum(lengths)
    return chars[ends - lengths] - 1, chars[ends - 1]


def tokens_in_sections(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross a border.

    Section i is the characters from borders[i] to borders[i + 1]; the sections
    together cover the text.
    """
    first = np.searchsorted(borders, starts, side="right") - 1
    last = np.searchsorted(borders, ends - 1, side="right") - 1
    return np.bincount(first, minlength=len(borders) - 1), int((last > first).sum())


def line_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of every text: doc_id, n_tokens, n_crossing, line_tokens.

    A line includes the newline that ends it; ``line_tokens`` has one count per
    line, in order, and sums to ``n_tokens``.  ``n_crossing`` counts the tokens
    that reach into a later line.  A null or empty text has no lines.  Columns
    other than doc_id and text are ignored, and repeated rows are counted each.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def counts(bpe, sizes: np.ndarray, raw: bytes | None) -> tuple[int, int, np.ndarray]:
        if not raw:
            return 0, 0, np.empty(0, dtype=np.int64)
        text = np.frombuffer(raw, dtype=np.uint8)
        ids = np.frombuffer(bpe.encode(raw.decode("utf-8")), dtype="<u4")
        starts, ends = token_spans(text, sizes[ids])
        characters = text[(text & 0xC0) != 0x80]
        borders = np.unique(np.concatenate(([0], np.flatnonzero(characters == 0x0A) + 1, [len(characters)])))
        lines, crossing = tokens_in_sections(starts, ends, borders)
        return len(ids), crossing, lines

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = automaton(definition.value)
        sizes = np.zeros(max(bpe.labels) + 1, dtype=np.int64)
        sizes[list(bpe.labels)] = [len(x) for x in bpe.labels.values()]
        for part, texts in text_slices(batches):
            found = [counts(bpe, sizes, raw) for raw in texts]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([f[0] for f in found], pa.int64()),
                pa.array([f[1] for f in found], pa.int64()),
                pa.array([f[2] for f in found], pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "n_crossing", "line_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_crossing bigint, line_tokens array<bigint>")
