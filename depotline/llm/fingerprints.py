"""64-bit SimHash fingerprints of whole texts, from hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, Words, pieces

SEED = 42
#: For each byte, its eight bits as eight bytes.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """One unsigned fingerprint per text: a bit is set if over half of the shingles' hashes set it."""
    words = Words(texts)
    out = np.zeros(len(texts), np.uint64)
    if not len(words):
        return out
    # Each word in lower case, followed by one space: a shingle is then one slice.
    after = words.inside.copy()
    after[1:] |= words.inside[:-1]
    spaced = np.where(words.inside, LOWER[words.data], np.uint8(32))[after].tobytes()
    ends = np.cumsum(words.ends - words.starts + 1) - 1
    starts = ends - (words.ends - words.starts)
    owner, word = words.owners(), np.arange(len(words))
    last = words.bounds[1:][owner] - 1
    first = (word + shingle - 1 <= last) | (word == words.bounds[:-1][owner])
    stops = ends[np.minimum(word + shingle - 1, last)][first]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(spaced[a:b], SEED) for a, b in zip(starts[first].tolist(), stops.tolist(), strict=True)], ">u8")
    texts_with, begins, counts = np.unique(owner[first], return_index=True, return_counts=True)
    # Eight one-byte counters share a word of 64 bits, so no more than 255 hashes are added at once.
    rank = np.arange(len(hashes)) - np.repeat(begins, counts)
    runs = np.flatnonzero(rank % 255 == 0)
    partial = np.add.reduceat(SPREAD[hashes.view(np.uint8).reshape(-1, 8)], runs, axis=0).view(np.uint8)
    totals = np.add.reduceat(partial, np.searchsorted(runs, begins), axis=0, dtype=np.int64)
    out[texts_with] = np.packbits(2 * totals > counts[:, None], axis=1).view(">u8").ravel()
    return out


def add_fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and the fingerprint of ``text``, as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            prints = fingerprints(part["text"], shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(prints)], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    plain = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(run, f"key {kind}, fingerprint long")
