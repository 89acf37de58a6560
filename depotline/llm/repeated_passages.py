"""Removing passages that an earlier document already has, word for word.

A word goes if it lies in a stretch of ``window`` consecutive words that also stands in a document
with a smaller id. Such a stretch holds a whole block of half its length from the fixed grid that cuts
each document into non-overlapping blocks. So the blocks of all documents are the anchors, every
rolling window of that length probes them, and only where a probe meets an anchor of an earlier
document are the full stretches on both sides compared, which extends the hit to the whole repeat.

Both comparisons look alike: tasks post the hashes of their documents' windows to buckets, packed into
one row per bucket and piece of text, and each bucket answers with the hashes shared with an earlier
document. A bucket only keeps the smallest id per hash, so a passage found in a third of all documents
costs as much as any other words. Windows are told apart by 64-bit hashes.

Removal is judged on the input, not on what is left. NULL, empty and short texts repeat nothing.
Documents without an id keep their text; documents that share an id don't count as earlier.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import Words, hash_spans, pieces
from .columns import read_documents

MESSAGE = "bucket int, hashes binary, ids binary, counts binary"
ANSWER = "id long, shared binary"
#: Buckets per shuffle partition, so that one bucket's hashes fit easily into a task's memory.
BUCKETS_PER_PARTITION = 4


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window of ``size`` words that lies within one text."""
    starts = np.arange(max(len(words) - size + 1, 0))
    starts = starts[starts + size <= words.bounds[1:][words.owners()[: len(starts)]]]
    return starts, hash_spans(hashes, starts, starts + size)


def post(ids: np.ndarray, owners: np.ndarray, hashes: np.ndarray, buckets: int, short: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket: its distinct hashes, document by document, and how many each document has.

    ``short`` are the values to send in place of the hashes that choose the buckets. Their lowest bit is a
    mark, which a repeated value keeps if any of its places has it.
    """
    place = (hashes % np.uint64(buckets)).astype(np.int64) * (len(ids) + 1) + owners
    values, told = (hashes, hashes) if short is None else (short, short >> 1)
    order = np.lexsort((values, place))
    place, told = place[order], told[order]
    # The last of equal values is a marked one, if there is any.
    last = np.append((place[1:] != place[:-1]) | (told[1:] != told[:-1]), True)[: len(place)]
    place, hashes = place[last], values[order][last]
    bucket, owners = np.divmod(place, len(ids) + 1)
    runs = np.flatnonzero(np.diff(place, prepend=-1))
    counts = np.diff(runs, append=len(hashes)).astype(np.uint32)
    names, first = np.unique(bucket[runs], return_index=True)
    rows = list(zip(first, [*first[1:], len(runs)], strict=True)) if len(runs) else []
    edges = np.append(runs, len(hashes))
    columns = [
        pa.array(names, pa.int32()),
        pa.array([hashes[edges[a] : edges[b]].tobytes() for a, b in rows], pa.binary()),
        pa.array([ids[owners[runs[a:b]]].tobytes() for a, b in rows], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in rows], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "hashes", "ids", "counts"])


def answer(messages: pa.Table, anchored: bool) -> pa.Table:
    """For each document the bucket's hashes that it shares with an earlier document.

    With ``anchored`` the lowest bit of a hash marks an anchor: only those can be met, and the
    document that holds the anchor is told too.
    """
    read = lambda name, kind: np.frombuffer(b"".join(messages[name].to_pylist()), kind)
    hashes = read("hashes", np.uint32 if anchored else np.uint64)
    ids = np.repeat(read("ids", np.int64), read("counts", np.uint32))
    anchor = (hashes & 1).astype(bool) if anchored else np.ones(len(hashes), bool)
    values = hashes >> 1 if anchored else hashes
    order = np.argsort(values, kind="stable")
    values, ids, anchor = values[order], ids[order], anchor[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    sizes = np.diff(starts, append=len(values))
    earliest = np.repeat(np.minimum.reduceat(np.where(anchor, ids, np.iinfo(np.int64).max), starts), sizes)
    met = earliest < ids
    if anchored:
        met |= anchor & (np.repeat(np.maximum.reduceat(ids, starts), sizes) > ids)
    ids, values = ids[met], values[met].astype(np.uint64)
    if anchored:
        values |= np.uint64(messages["bucket"][0].as_py() << 32)
    order = np.argsort(ids, kind="stable")
    names, first = np.unique(ids[order], return_index=True)
    shared = [part.tobytes() for part in np.split(values[order], first[1:])] if len(names) else []
    return pa.table([pa.array(names, pa.int64()), pa.array(shared, pa.binary())], ["id", "shared"])


def exchange(messages: DataFrame, anchored: bool) -> DataFrame:
    """Each document's shared hashes from all buckets, as a list of packed arrays."""
    found = messages.groupBy("bucket").applyInArrow(lambda table: answer(table, anchored), ANSWER)
    return found.groupBy("id").agg(F.collect_list("shared").alias("shared"))


def code_anchors(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and upper 31 bits of a hash: what an answer about anchors is given in."""
    return (hashes % np.uint64(buckets) << np.uint64(32)) | (hashes >> np.uint64(33))


def member(codes: np.ndarray, owners: np.ndarray, shared: pa.Array) -> np.ndarray:
    """Whether each text's codes are among those it shares."""
    out = np.zeros(len(codes), bool)
    edges = np.searchsorted(owners, np.arange(len(shared) + 1))
    for k, parts in enumerate(shared.to_pylist()):
        if parts and edges[k] < edges[k + 1]:
            out[edges[k] : edges[k + 1]] = np.isin(codes[edges[k] : edges[k + 1]], np.frombuffer(b"".join(parts), np.uint64))
    return out


def repeated_words(docs: DataFrame, window: int, finish: Callable[[pa.RecordBatch, Words, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Find the repeated words of ``docs (id long, text string)`` and hand them to ``finish``, piece by piece."""
    block = (window + 1) // 2
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text", 8 << 20):
            words = Words(part["text"])
            starts, hashes = windows(words, words.hashes(), block)
            owners = words.owners()[starts]
            on_grid = (starts - words.bounds[owners]) % block == 0
            short = (hashes >> np.uint64(33) << np.uint64(1) | on_grid.astype(np.uint64)).astype(np.uint32)
            yield post(part["id"].to_numpy(), owners, hashes, buckets, short)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = (batch.filter(batch["shared"].is_valid()) for batch in batches)
        for part in pieces(met, "text", 8 << 20):
            words = Words(part["text"])
            each = words.hashes()
            starts, hashes = windows(words, each, block)
            hit = np.zeros(len(words) + 1, np.int64)
            hit[starts + 1] = member(code_anchors(hashes, buckets), words.owners()[starts], part["shared"])
            hits = np.cumsum(hit)
            starts, hashes = windows(words, each, window)
            near = hits[starts + window - block + 1] > hits[starts]
            yield post(part["id"].to_numpy(), words.owners()[starts[near]], hashes[near], buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            words = Words(part["text"])
            starts, hashes = windows(words, words.hashes(), window)
            starts = starts[member(hashes, words.owners()[starts], part["shared"])]
            change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
            yield finish(part, words, np.cumsum(change)[: len(words)] > 0)

    named = docs.where("id is not null and text is not null")
    anchors = exchange(named.mapInArrow(probe, MESSAGE), True)
    # Both joins keep all documents, so that Spark shuffles the texts once and reads them twice.
    stretches = exchange(docs.join(anchors, "id", "left").mapInArrow(compare, MESSAGE), False)
    return docs.join(stretches, "id", "left").mapInArrow(remove, schema)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """``key``, the ``text`` left (words joined by one space), ``n_words`` before and ``n_removed``."""

    def finish(part: pa.RecordBatch, words: Words, gone: np.ndarray) -> pa.RecordBatch:
        stays = np.repeat(~gone, words.ends - words.starts + 1)
        after = words.inside.copy()
        after[1:] |= words.inside[:-1]
        spaced = np.where(words.inside, words.data, np.uint8(32))[after][stays].tobytes()
        lengths = np.cumsum(np.where(gone, 0, words.ends - words.starts + 1))
        edges = np.concatenate([[0], lengths])[words.bounds]
        kept = [spaced[a : max(b - 1, a)].decode() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
        columns = [part["id"], pa.array(kept, pa.string()), pa.array(np.diff(words.bounds)), pa.array(removed.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "n_removed"])

    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    out = repeated_words(plain, window, finish, "id long, text string, n_words long, n_removed long")
    return out.select(F.col("id").alias(key), F.col("text").alias(text), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document how many words repeat an earlier document, and a digest of the words left."""
    left = remove_repeated_passages(read_documents(spark, source_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
