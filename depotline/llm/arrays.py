"""Words of Arrow text columns as numpy arrays, for code that runs inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: An odd multiplier and its inverse modulo 2**64, for polynomial hashes from running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def pieces(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes``; one text is never cut."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def visible(data: np.ndarray) -> np.ndarray:
    return ~WHITE[data]


class Words:
    """The words of a column of texts: runs of anything but ASCII white space, or of the bytes that ``belong``.

    ``data`` holds the texts' bytes, each followed by a line feed. Word ``j`` is
    ``data[starts[j]:ends[j]]``; text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, belong: Callable[[np.ndarray], np.ndarray] = visible):
        filled = pc.fill_null(texts, "")
        self.text_ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        every = pa.ListArray.from_arrays(pa.array([0, len(filled)], pa.int32()), filled)
        self.data = np.frombuffer(pc.binary_join(every, "\n")[0].as_buffer(), np.uint8)
        self.data = np.concatenate([self.data, np.array([10], np.uint8)]) if len(filled) else self.data
        self.inside = belong(self.data)
        change = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = change[::2], change[1::2]
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, self.text_ends)])

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, lower: bool = False) -> np.ndarray:
        data = LOWER[self.data] if lower else self.data
        return hash_spans(data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``: equal spans hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def powers(base: int, n: int) -> np.ndarray:
    """The powers of ``base`` modulo 2**64, from 0 on; made anew each time, so that workers don't keep them."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole of a 64-bit hash."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))
