"""Benchmark decontamination: documents that hold a benchmark item, word for word or lightly edited.

Edit distance is turned into Hamming distance by random walks: a walk reads a word of a window at
each step, and random bits of that word decide whether it moves on, so walks over similar windows
fall into step again after an edit. Two windows are candidates if, in one of several walks, the words
read at a few sampled steps agree. Each candidate is confirmed by the exact edit distance between the item
and the passage.

Walks drift apart the longer they run over edited text, so windows are short whatever the item's length: any
stretch of an item can find it, and the longer it is, the more stretches there are. Each text is scanned at
half-window distances from its own beginning. Walks are repeated until they find the share
``recall`` of items that are edited as far as allowed, which is tried out on random words.

An item counts as found if a passage is within ``1 - similarity`` edits per item word. Letters A-Z
are compared without case. Items under ``MIN_WORDS`` words must be there word for word, as one edit could
turn them into any other short sentence. Those under ``MIN_EXACT_WORDS`` words, such as a bare name or
"yes", stand in texts that never saw the benchmark; they and NULL items are never found. NULL and empty
texts hold no item.

The items are the query set: they are read in blocks of bounded size, and every block meets all
documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .arrays import Words, hash_spans, mix, pieces
from .columns import read_documents

MIN_EXACT_WORDS, MIN_WORDS = 4, 8
#: Words of a window, and steps compared in each walk over it.
WINDOW, SAMPLED = 8, 3
#: Edited items of each length that the number of walks is tried out on, and the most walks tried.
TRIALS, MOST_WALKS = 200, 1000
#: Words of all items in a block, which bounds what each task holds.
BLOCK_WORDS = 500_000


class ItemIndex:
    """A block of items, findable by the signatures of the windows that start in them."""

    def __init__(self, items: list[tuple[object, str]], similarity: float, recall: float):
        self.ids, self.words, self.edits = [], [], []
        short = defaultdict(list)
        for key, text in items:
            words = Words(pa.array([text])).hashes(lower=True)
            if len(words) >= MIN_WORDS:
                self.ids.append(key)
                self.words.append(words)
                self.edits.append(edits_allowed(len(words), similarity))
            elif len(words) >= MIN_EXACT_WORDS:
                short[len(words)].append((int(hash_spans(words, np.array([0]), np.array([len(words)]))[0]), key))
        #: Of each length: the hashes of the short items in order, and the place of the first one in ``ids``.
        self.short = {}
        for size, hashed in short.items():
            hashed.sort(key=lambda one: one[0])
            self.short[size] = np.array([one for one, _ in hashed], np.uint64), len(self.ids)
            self.ids += [key for _, key in hashed]
        spaced, begins = apart(self.words)
        item, offset = grid(np.array([len(words) for words in self.words], np.int64) - WINDOW // 2 + 1, 1)
        self.walks = walks_needed(similarity, recall)
        signed = [walk(spaced, begins[item] + offset, number) for number in range(self.walks)]
        telling = np.stack([some for _, some in signed])
        signatures = np.stack([some for some, _ in signed])[telling]
        #: Each signature once, and for each walk and window the number of its signature, if it tells enough.
        self.signatures, numbers = np.unique(signatures, return_inverse=True)
        self.windows = np.full(telling.shape, -1, np.int32)
        self.windows[telling] = numbers
        self.window_bounds = np.searchsorted(item, np.arange(len(self.words) + 1))
        #: The items that have each signature, end to end.
        self.owners = np.broadcast_to(item.astype(np.int32), telling.shape)[telling][np.argsort(numbers, kind="stable")]
        self.owner_bounds = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(self.signatures)))])
        #: The different words of each item, end to end.
        different = [np.unique(words) for words in self.words]
        self.different = np.concatenate([np.zeros(0, np.uint64), *different])
        self.different_bounds = np.cumsum([0, *map(len, different)])
        self.seen = np.zeros(1 << 22, bool)
        self.seen[signatures >> np.uint64(42)] = True

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, edits, end)`` for every item found in texts whose words are given end to end."""
        yield from self.search_short(words, bounds)
        spaced, begins = apart(np.split(words, bounds[1:-1]))
        text, start = grid(np.diff(bounds), WINDOW // 2)
        met = [np.zeros((3, 0), np.int64)]
        for number in range(self.walks):
            signatures, telling = walk(spaced, begins[text] + start, number)
            maybe = np.flatnonzero(self.seen[signatures >> np.uint64(42)] & telling)
            known = np.searchsorted(self.signatures, signatures[maybe])
            same = self.signatures[np.minimum(known, len(self.signatures) - 1)] == signatures[maybe]
            met.append(np.stack([text[maybe[same]], known[same], start[maybe[same]]]))
        texts, known, starts = (column := np.concatenate(met, axis=1))[:, np.lexsort(column[::-1])]
        edges = np.flatnonzero(np.diff(texts, prepend=-1, append=-1))
        for low, high in pairwise(edges.tolist()):
            own = words[bounds[texts[low]] : bounds[texts[low] + 1]]
            for item in self.likely(np.unique(known[low:high]), own).tolist():
                edits, end = self.best_passage(item, own, known[low:high], starts[low:high])
                if edits <= self.edits[item]:
                    yield int(texts[low]), item, edits, end

    def likely(self, known: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The items with any of the signatures ``known`` that don't lack too many of a text's ``own`` words.

        Many items may share an opening. A text that has it, however often, meets each of them once here.
        """
        some, nth = grid(np.diff(self.owner_bounds)[known], 1)
        items = np.unique(self.owners[self.owner_bounds[known][some] + nth])
        some, nth = grid(np.diff(self.different_bounds)[items], 1)
        wanted, own = self.different[self.different_bounds[items][some] + nth], np.sort(own)
        # Each item word that the text lacks is an edit.
        lacking = own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] != wanted
        return items[np.bincount(some, lacking, len(items)) <= np.array(self.edits, np.int64)[items]]

    def best_passage(self, item: int, own: np.ndarray, known: np.ndarray, starts: np.ndarray) -> tuple[int, int]:
        """The fewest edits between an item and a passage of a text, and where that ends.

        The text has the signatures ``known``, in order, at ``starts``.
        """
        size, slack = len(self.words[item]), self.edits[item]
        windows = self.windows[:, self.window_bounds[item] : self.window_bounds[item + 1]]
        first = np.searchsorted(known, windows, "left")
        some, nth = grid((np.searchsorted(known, windows, "right") - first).ravel(), 1)
        places = np.unique(starts[first.ravel()[some] + nth] - some % windows.shape[1])
        best = slack + 1, 0
        for low, high in stretches(places.tolist(), size, slack):
            low, passage = max(low, 0), own[max(low, 0) : max(high, 0)]
            if len(set(self.words[item].tolist()) - set(passage.tolist())) <= slack:
                edits, end = edits_within(self.words[item], passage)
                best = min(best, (edits, low + end))
        return best

    def search_short(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """As :meth:`search`, for the short items: each window of their length is looked up by its hash."""
        for size, (hashes, begin) in self.short.items():
            text, start = grid(np.maximum(np.diff(bounds) - size + 1, 0), 1)
            at = bounds[text] + start
            windows = hash_spans(words, at, at + size)
            first = np.searchsorted(hashes, windows, "left")
            some, nth = grid(np.searchsorted(hashes, windows, "right") - first, 1)
            found = np.stack([text[some], begin + first[some] + nth, start[some] + size], axis=1)
            for (text, item), group in groupby(np.unique(found, axis=0).tolist(), lambda row: row[:2]):
                yield text, item, 0, next(group)[2]


def edits_allowed(size: int, similarity: float) -> int:
    return int((1 - similarity) * size + 1e-9)


def apart(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with a zero after each, where walks come to rest, and where each text begins."""
    end = np.zeros(1, np.uint64)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
    return np.concatenate([end, *(part for text in texts for part in (text, end))])[1:], begins


def grid(sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``sizes`` its number and 0, ``step``, ``2 * step`` and so on below it."""
    counts = -(-sizes // step)
    owners = np.repeat(np.arange(len(sizes)), counts)
    return owners, (np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]) * step


def stretches(places: Iterable[int], size: int, slack: int) -> Iterator[tuple[int, int]]:
    """Where an item of ``size`` words may lie that seems to begin at ``places``, in order; overlaps are joined."""
    low = high = None
    for place in places:
        if high is not None and place - slack > high:
            yield low, high
            low = None
        low, high = place - slack if low is None else low, place + size + slack
    if high is not None:
        yield low, high


def walk(words: np.ndarray, starts: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of the windows at ``starts``, and which of them tell enough.

    A signature is a hash of the words at the walk's sampled steps. If the walk stood still between two of
    them, it has fewer words, which any text may share by chance.
    """
    draw = Random(number)
    sampled = set(draw.sample(range(WINDOW), SAMPLED))
    at, signature = starts.copy(), np.full(len(starts), number, np.uint64)
    last, telling = np.full(len(starts), -1), np.ones(len(starts), bool)
    for step in range(max(sampled) + 1):
        word = words[at]
        if step in sampled:
            signature = (signature ^ word) * np.uint64(0xD6E8FEB86659FD93)
            signature ^= signature >> np.uint64(32)
            telling &= at != last
            last = at.copy()
        at += ((word >> np.uint64(draw.randrange(64))) & np.uint64(1)).astype(np.int64)
    return signature, telling


@cache
def walks_needed(similarity: float, recall: float) -> int:
    """How many walks find the share ``recall`` of the items of each length, edited as far as allowed.

    Items twice as long as the window and longer have more stretches to be found by, so they need fewer.
    """
    draw = np.random.default_rng(1)
    items, passages = [], []
    for size in np.repeat(np.arange(WINDOW, 2 * WINDOW), TRIALS).tolist():
        items.append(draw.integers(1, 1 << 63, size, np.uint64))
        edited = items[-1].tolist()
        for _ in range(edits_allowed(size, similarity)):
            place, kind = int(draw.integers(len(edited))), int(draw.integers(3))
            edited[place : place + (kind < 2)] = draw.integers(1, 1 << 63, int(kind > 0), np.uint64).tolist()
        around = draw.integers(1, 1 << 63, int(draw.integers(WINDOW // 2)) + WINDOW, np.uint64)
        passages.append(np.concatenate([around[WINDOW:], np.array(edited, np.uint64), around[:WINDOW]]))
    found = np.zeros(len(items), bool)
    sides = []
    for texts, step in ((items, 1), (passages, WINDOW // 2)):
        words, begins = apart(texts)
        pair, start = grid(np.array([len(text) for text in texts]) - WINDOW // 2 + 1, step)
        sides.append((words, begins[pair] + start, pair))
    for number in range(MOST_WALKS):
        # Told apart by pair, so that only an item's own passage counts.
        (own, telling), (other, _) = (walk(words, starts, number) for words, starts, _ in sides)
        own, other = (some ^ mix(pair.astype(np.uint64)) for some, (*_, pair) in zip((own, other), sides, strict=True))
        found[sides[0][2][np.isin(own, other) & telling]] = True
        if found.reshape(-1, TRIALS).mean(axis=1).min() >= recall:
            return number + 1
    raise ValueError(f"{MOST_WALKS} walks don't find {recall:.0%} of items at a similarity of {similarity}")


def edits_within(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The fewest word edits between ``item`` and any stretch of ``passage``, and where that ends.

    One column of the edit-distance table is two bit sets: where it rises and where it falls.
    """
    places: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item.tolist()):
        places[word] |= 1 << k
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rise, fall, score = every, 0, len(item)
    best = score, 0
    for end, word in enumerate(passage.tolist(), 1):
        same = places.get(word, 0)
        diagonal = (((same & rise) + rise) ^ rise) | same | fall
        right_up, right_down = fall | (every & ~(diagonal | rise)), rise & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1) & every, (right_down << 1) & every
        rise, fall = right_down | (every & ~(diagonal | right_up)), right_up & diagonal
        if score < best[0]:
            best = score, end
    return best


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of about ``BLOCK_WORDS`` words (one longer item is a block of its own)."""
    block, words = [], 0
    for row in items.select(F.col(key), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        size = len(row[1].split())
        if block and words + size > BLOCK_WORDS:
            yield block
            block, words = [], 0
        block.append((row[0], row[1]))
        words += size
    if block:
        yield block


def find_items(
    docs: DataFrame,
    items: DataFrame,
    doc_key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    similarity: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``edits`` is the edit distance in words and ``end_word`` the place after the passage's last word.
    """
    doc_kind, item_kind = docs.schema[doc_key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    schema = f"doc_key {doc_kind}, item_key {item_kind}, edits int, end_word int"
    item_type = to_arrow_type(items.schema[item_key].dataType)
    plain = docs.select(F.col(doc_key).alias("doc_key"), F.col(text).cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, item_key, text):
        index = ItemIndex(block, similarity, recall)

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part in pieces(batches, "text"):
                words = Words(part["text"])
                hits = list(index.search(words.hashes(lower=True), words.bounds))
                rows = part["doc_key"].take(pa.array([h[0] for h in hits], pa.int64()))
                keys = pa.array([index.ids[h[1]] for h in hits], item_type)
                columns = [rows, keys, *(pa.array([h[k] for h in hits], pa.int32()) for k in (2, 3))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_key", "item_key", "edits", "end_word"])

        found = found.union(plain.mapInArrow(run, schema))
    return found.select(F.col("doc_key").alias(doc_key), F.col("item_key").alias(item_key), "edits", "end_word")


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """The rows of ``docs`` whose text holds none of the items."""
    clean = docs
    for block in item_blocks(items, items.columns[0], text):
        index = ItemIndex(block, similarity, recall)

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part in pieces(batches, text):
                words = Words(part[text])
                keep = np.ones(len(part), bool)
                keep[[hit[0] for hit in index.search(words.hashes(lower=True), words.bounds)]] = False
                yield part.filter(pa.array(keep))

        clean = clean.mapInArrow(run, docs.schema)
    return clean


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how far the passage was edited."""
    return find_items(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
