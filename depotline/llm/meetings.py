"""Letting many rows pass by a group that a task holds, so that every one meets the whole group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def meetings[T](
    batches: Iterator[pa.RecordBatch], prepare: Callable[[pa.RecordBatch], T], block: int
) -> Iterator[tuple[T, pa.RecordBatch]]:
    """Each group's held rows, as ``prepare`` turns them, with every ``block`` of its rows that ask.

    Rows come sorted by ``group`` and ``asks``, which is false for the rows to hold. Only these stay in
    memory; groups without any are skipped.
    """
    group, parts, held = None, [], None
    for batch in batches:
        names = batch["group"].dictionary_encode().indices.to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(names)) + 1, [len(batch)]]).tolist()
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            rows = batch.slice(low, high - low)
            if not len(rows):
                continue
            if (name := rows["group"][0].as_py()) != group:
                group, parts, held = name, [], None
            first = int(np.searchsorted(rows["asks"].to_numpy(zero_copy_only=False), True))
            if first:
                parts.append(rows.slice(0, first))
            for start in range(first, len(rows), block):
                if parts:
                    held, parts = prepare(pa.concat_batches(parts)), []
                if held is not None:
                    yield held, rows.slice(start, block)
