"""Runs of words that repeat with a period: ``a b c a b c a b c ...``, found in whole texts.

A run is a stretch of consecutive words that repeats at least three times, has 24 words or more and
cannot be made longer on either side. Collapsing a run keeps its first period.

Periods under 16 are looked for one by one. For longer ones, each dyadic scale ``t`` (8, 16, 32, ...)
serves the periods from ``2 * t`` up to ``4 * t``. It chooses a synchronising set: places whose
neighbourhood of ``2 * t`` words has the smallest hash at one of its ends. Equal neighbourhoods are so
chosen alike, and every run has one of them in each of its periods, unless it is highly periodic, in
which case a smaller scale has found it. Chosen places with equal neighbourhoods propose a period, and
the words themselves then say how far it reaches. No run is missed, whatever the hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Words, pieces

#: Fewest words of a run, and how often it repeats at least; the search relies on three times.
SHORTEST, REPEATS = 24, 3
#: The smallest scale; periods below twice that are looked for one by one.
SCALE = 8
#: Chosen neighbourhoods that are equal start over a third of the scale apart, so that many lie within a period.
NEXT = 12
NOWHERE = np.uint64((1 << 64) - 1)

Run = tuple[int, int, int]


def word_ids(words: Words) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data[words.inside])]
    return pa.Array.from_buffers(pa.large_binary(), len(words), buffers).dictionary_encode().indices.to_numpy()


def stretches(ids: np.ndarray, period: int, least: int) -> list[tuple[int, int]]:
    """Where ``ids`` has this period for ``least`` places or more, as starts and ends."""
    same = np.flatnonzero(ids[period:] == ids[:-period])
    if not len(same):
        return []
    breaks = np.flatnonzero(np.diff(same) > 1)
    starts, ends = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)] + 1 + period
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist(), strict=True))


def extend(ids: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``place`` in which ``ids`` has this period; its ends differ from all."""
    ends = []
    for step in (1, -1):
        at, size = place if step > 0 else place - 1, 64
        while True:
            here = ids[at : at + size] if step > 0 else ids[max(at - size + 1, 0) : at + 1][::-1]
            there = ids[at + period : at + period + size] if step > 0 else ids[max(at - size + 1, 0) + period : at + 1 + period][::-1]
            differ = np.flatnonzero(here[: len(there)] != there)
            if len(differ):
                ends.append(at + step * int(differ[0]))
                break
            at, size = at + step * len(there), size * 2
    return ends[1] + 1, ends[0] + period


def combine(hashes: np.ndarray, reach: int) -> np.ndarray:
    """From the hashes of ``reach`` words from each place on, those of twice as many."""
    out = hashes * np.uint64(0x9E3779B97F4A7C15)
    out[:-reach] += hashes[reach:]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def chosen_places(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Places where the smallest hash of the ``scale + 1`` from there on is the first or the last."""
    least, reach = hashes.copy(), 1
    while reach < scale:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    first, last = hashes[:-scale], hashes[scale:]
    least = np.minimum(least[:-scale], last)
    return np.flatnonzero(((least == first) | (least == last)) & (least != NOWHERE))


def find_runs(ids: np.ndarray, sizes: np.ndarray) -> list[Run]:
    """Start, end and smallest period of each run in texts of these ``sizes``, put end to end.

    Every text is preceded by an id that occurs nowhere else, and one more follows the last.
    """
    found: dict[tuple[int, int], int] = {}  # smaller periods come first and stay
    for period in range(1, min(2 * SCALE, len(ids))):
        for stretch in stretches(ids, period, max(SCALE, REPEATS * period)):
            found.setdefault(stretch, period)
    hashes, reach, scale = ids.astype(np.uint64) + np.uint64(1), 1, SCALE
    places, sizes = np.arange(len(ids)), sizes + 1
    sizes[-1] += 1
    while True:
        long = sizes > 2 * REPEATS * scale
        if not long.any():
            break
        if not long.all():  # shorter texts cannot hold the periods of this scale
            stay = np.repeat(long, sizes)
            hashes, places, sizes = hashes[stay], places[stay], sizes[long]
        while reach < scale:
            hashes, reach = combine(hashes, reach), reach * 2
        wider = combine(hashes, scale)
        for (start, end), period in found.items():
            if 3 * period <= scale <= end - start:
                low, high = np.searchsorted(places, (start, end - scale + 1))
                hashes[low:high] = NOWHERE
        chosen = chosen_places(hashes, scale)
        chosen = chosen[np.argsort(wider[chosen], kind="stable")]
        around, proposed = wider[chosen], []
        for k in range(1, NEXT + 1):
            apart = chosen[k:] - chosen[:-k]
            alike = (around[k:] == around[:-k]) & (apart >= 2 * scale) & (apart < 4 * scale)
            proposed.append(np.stack([apart[alike], places[chosen[:-k][alike]]]))
        last, reached = 0, 0
        pairs = np.concatenate(proposed, axis=1)
        for period, place in pairs[:, np.lexsort((pairs[1], pairs[0]))].T.tolist():
            if period == last and place < reached:
                continue
            start, end = extend(ids, place, period)
            last, reached = period, end - period
            if end - start >= REPEATS * period:
                found.setdefault((start, end), period)
        hashes, reach, scale = wider, 2 * scale, 2 * scale
    return [(start, end, period) for (start, end), period in found.items() if end - start >= SHORTEST]


def collapse(texts: pa.Array) -> tuple[pa.Array, list[list[dict]]]:
    """The words of each text without the repeats, joined by one space, and its runs."""
    words = Words(texts)
    counts, runs = np.diff(words.bounds), [[] for _ in range(len(texts))]
    # Text i has its words from bounds[i] + i + 1 on, after an id of its own.
    heads = words.bounds + np.arange(len(words.bounds))
    ids = np.empty(len(words) + len(heads), np.int64)
    ids[heads] = len(words) + np.arange(len(heads))
    ids[np.arange(len(words)) + words.owners() + 1] = word_ids(words)
    kept = words.inside.copy()
    last = words.bounds[1:] - 1  # the last word that stays, of each text with words
    dropped = []
    for start, end, period in sorted(find_runs(ids, counts)):
        text = int(np.searchsorted(heads, start, "right")) - 1
        runs[text].append({"start": start - int(heads[text]) - 1, "length": end - start, "period": period})
        dropped.append((start + period - text - 1, end - text - 1))
        kept[words.starts[dropped[-1][0]] : words.ends[dropped[-1][1] - 1]] = False
    stays = np.ones(len(words), bool)
    for low, high in dropped:
        stays[low:high] = False
    if dropped:
        last = np.maximum.accumulate(np.where(stays, np.arange(len(words)), -1))[np.maximum(last, 0)]
    after = kept.copy()
    after[1:] |= kept[:-1]
    after[words.ends[last[counts > 0]]] = False
    lengths = np.add.reduceat(after, np.append(0, words.text_ends[:-1]), dtype=np.int64)
    data = np.where(kept, words.data, np.uint8(32))[after]
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]), runs


def collapse_periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its ``key``, the ``runs`` in its text and the ``text`` without their repeats.

    ``runs`` holds start (a word's number, from 0), length and period, by start and then period. A word
    goes if a run holds it after that run's first period; what stays is joined by single spaces. NULL
    and empty texts have no words, no runs and an empty text. Rows are judged one by one, so repeated
    keys and texts do no harm; other columns are left out.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            texts, runs = collapse(part["text"])
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(runs, run_type), texts.cast(pa.string())], [key, "runs", text])

    kind = docs.schema[key].dataType.simpleString()
    plain = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(run, f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, `{text}` string")
