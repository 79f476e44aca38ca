"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton reads tokens.  It starts with one arc per byte, and every merge
(u, v) -> w adds one gadget: the step from u to v is closed, and an arc w is
opened wherever u followed by v could be read until then.  After the last gadget
a text has exactly one path, which is its encoding.  With a state per last token
and tens of thousands of arcs per state the full table would be huge, so the
gadgets stay a table and a step (u, w) is worked out of it when first met, by
undoing the gadgets from the newest back, and kept.  A byte trie of the arc
labels drives the transitions inside a word; decoding emits the labels.
"""

from __future__ import annotations

import functools
import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocyte.llm.arrow_groups import text_slices

# The split pattern of byte-level vocabularies: contractions, words, numbers, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A worker keeps the encodings of this many recent words (of at most LONGEST_KEPT characters), and of as
# many before them, and this many automaton steps; what it no longer keeps is worked out again.
KEPT_WORDS, LONGEST_KEPT, KEPT_STEPS = 100_000, 64, 200_000
_TOKEN = -1  # the key of a trie node's token, beside its bytes


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as U+0100 onwards."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Packed token ids of the words met lately."""

    def __init__(self, encode_word):
        super().__init__()
        self._encode_word = encode_word
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode_word(word.encode("utf-8", "surrogatepass"))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class MergeAutomaton:
    """Encodes and decodes texts for one vocabulary file (JSON with ``vocab`` and ``merges``)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or model["type"] != "BPE":
            raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
        letters, vocab = byte_letters(), model["vocab"]
        self.labels = {i: bytes(letters[c] for c in token) for token, i in vocab.items()
                       if all(c in letters for c in token)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._born = dict.fromkeys(self.labels, -1)
        self._closed: dict[tuple[int, int], int] = {}
        arcs = [i for i, label in self.labels.items() if len(label) == 1]
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            if token in self._parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self._closed[pair], self._parts[token], self._born[token] = rank, pair, rank
            if self._open(*pair, rank):
                arcs.append(token)
        self._trie: dict = {}
        for token in arcs:
            node = self._trie
            for byte in self.labels[token]:
                node = node.setdefault(byte, {})
            node[_TOKEN] = token
        self._steps: dict[int, bool] = {}
        self._words = _Words(self._encode_word)
        self._find = regex.compile(WORDS).findall
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: text.encode("utf-8") for text, i in self._added.items()}
        self._split_added = regex.compile("(" + "|".join(map(regex.escape, self._added)) + ")").split if self._added else None

    def _open(self, left: int, right: int, until: int) -> bool:
        """Whether ``right`` can be read after ``left`` when the gadgets before ``until`` are in place."""
        closed, born = self._closed, self._born
        while True:
            if closed.get((left, right), until) < until:
                return False
            if born[left] < 0 and born[right] < 0:
                return True
            # Of two tokens made by one merge, the left one was made first.
            if born[right] >= born[left]:
                until, right = born[right] + 1, self._parts[right][0]
            else:
                until, left = born[left], self._parts[left][1]

    def _arcs(self, word: bytes, start: int) -> list[tuple[int, int]]:
        """Tokens whose label begins at ``start``, as (token, end), the longest last."""
        found, node = [], self._trie
        for end in range(start, len(word)):
            node = node.get(word[end])
            if node is None:
                break
            if _TOKEN in node:
                found.append((node[_TOKEN], end + 1))
        return found

    def _step(self, before: int, token: int) -> bool:
        if len(self._steps) >= KEPT_STEPS:
            self._steps.clear()
        is_open = self._steps[before << 32 | token] = self._open(before, token, len(self._closed))
        return is_open

    def _encode_word(self, word: bytes) -> bytes:
        """Follow the arcs through a word, the longest label first.

        Each prefix has one path at most, so an end that led nowhere is never tried again.
        """
        path, ends, choices, dead, steps = [], [0], [self._arcs(word, 0)], set(), self._steps
        while ends[-1] < len(word):
            arcs = choices[-1]
            while arcs:
                token, end = arcs.pop()
                if end in dead:
                    continue
                if path:
                    is_open = steps.get(path[-1] << 32 | token)
                    if not (self._step(path[-1], token) if is_open is None else is_open):
                        continue
                path.append(token)
                ends.append(end)
                choices.append(self._arcs(word, end))
                break
            else:
                dead.add(ends.pop())
                choices.pop()
                path.pop()
        return struct.pack(f"<{len(path)}I", *path)

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian unsigned 32-bit integers."""
        word = self._words.__getitem__
        if not self._added or not any(t in text for t in self._added):
            return b"".join(map(word, self._find(text)))
        out = []
        for i, part in enumerate(self._split_added(text)):
            out.append(np.array([self._added[part]], dtype="<u4").tobytes() if i % 2
                       else b"".join(map(word, self._find(part))))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that packed token ids stand for."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def automaton(definition: str) -> MergeAutomaton:
    """The automaton of a vocabulary definition, compiled once per worker process."""
    return MergeAutomaton(definition)


def read_definition(tokenizer: str | None = None) -> str:
    """A vocabulary file's content; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str | None = None, decode: bool = False) -> DataFrame:
    """Token ids of every text: ``(doc_id, n_tokens, ids)``, and with ``decode`` the ``decoded`` text.

    Needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows
    are encoded each.  ``ids`` packs little-endian unsigned 32-bit integers.  A
    null or empty text has no tokens.  Strings of added tokens such as an
    end-of-text mark become that token.  The vocabulary file is read on the
    driver and sent to the workers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = automaton(definition.value)
        for part, texts in text_slices(batches):
            ids = [bpe.encode((t or b"").decode("utf-8")) for t in texts]
            columns = [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([bpe.decode(x).decode("utf-8", "replace") for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"][: len(columns)])

    schema = "doc_id bigint, n_tokens bigint, ids binary" + ", decoded string" * decode
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
