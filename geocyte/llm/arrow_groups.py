"""Helpers for Arrow tasks: small text slices, and whole groups from sorted batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_ROWS = 256


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text"
                ) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Batches in slices of a few hundred rows, each with its texts as UTF-8 bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            yield part, part.column(column).cast(pa.binary()).to_pylist()
    # Workers outlive their tasks; what the batches took goes back to the machine.
    pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole groups of a sorted integer ``key``, with the group borders.

    Group i of a table is its rows borders[i] to borders[i + 1].  A group may
    span several batches; groups are never split.
    """
    pending: list[pa.RecordBatch] = []

    def table(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(parts)
        keys = rows.column(key).to_numpy()
        return rows, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if pending and pending[-1].column(key)[-1].as_py() != keys[0]:
            yield table(pending)
            pending = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield table([*pending, batch.slice(0, cut)])
            pending, batch = [], batch.slice(cut)
        pending.append(batch)
    if pending:
        yield table(pending)
