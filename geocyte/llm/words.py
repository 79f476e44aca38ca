"""Words and word shingles of one text as NumPy arrays of 64-bit hashes.

A word is a maximal run of characters other than the space and the control
characters U+0009 to U+000D.  These helpers work on one UTF-8 text at a time
inside a Spark task; a long text is hashed in pieces cut between words, so
the working memory stays a small multiple of the text.
"""

from __future__ import annotations

import hashlib

import numpy as np

_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LONG = 512  # bytes of a word from which it gets a cryptographic hash
_SAME = np.arange(1, 257, dtype=np.uint64)
_LOWER = _SAME.copy()
_LOWER[ord("A"): ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _PIECE + 1), _powers(_INVERSE, _PIECE + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start and end, for a text given as UTF-8 bytes."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~_SEPARATORS[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower_ascii: bool = False) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes give equal hashes wherever they stand.

    ``lower_ascii`` reads A-Z as a-z.  Spans must be in order and must not overlap.
    """
    table = _LOWER if lower_ascii else _SAME
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + _PIECE, side="right")))
        piece = text[first: ends[upto - 1]]
        up, down = (_UP, _DOWN) if len(piece) <= _PIECE else (
            _powers(_BASE, len(piece) + 1), _powers(_INVERSE, len(piece) + 1))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(table[piece] * up[: len(piece)], out=sums[1:])
        begin = starts[at:upto] - first
        out[at:upto] = (sums[ends[at:upto] - first] - sums[begin]) * down[begin]
        at = upto
    out = mix(out)
    for i in np.flatnonzero(ends - starts >= _LONG):  # sums of powers can meet for long artificial words
        out[i] = int.from_bytes(hashlib.blake2b(table[text[starts[i]: ends[i]]].astype(np.uint8).tobytes(), digest_size=8).digest(), "little")
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + hashes[k: k + n])
    return out


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of the word shingles of a UTF-8 text, A-Z read as a-z.

    A text of fewer than ``size`` words has its whole word sequence as its only
    shingle; a text without words, or null, has none.
    """
    raw = np.frombuffer(text or b"", dtype=np.uint8)
    hashes = span_hashes(raw, *word_bounds(raw), lower_ascii=True)
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes
