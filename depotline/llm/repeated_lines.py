"""Removing lines that an earlier line already says, exactly or but for one word.

Two lines are one edit apart if a word was replaced, added or left out. Then both have a variant in
common: what remains of each when at most one word is deleted. So every line's variants are hashed and
equal ones joined; within a variant only the earliest line matters, so a template that fills a million
lines costs a million rows, not their pairs. Partners found this way are confirmed on their words.

One edit also leaves the first or the second half of a line intact, so only lines that share a half with
another line need variants at all, and only of the words outside it; the others are settled by two hashes each.

Lines come in order of document id and place. A line goes if any earlier line is equal or one edit away,
as the input has them. Lines under ``MIN_WORDS`` words go only if an earlier one is equal: one word is too
much of them to call the rest the same. Lines without a word stay. NULL and empty texts stay as they are,
as do documents without an id; rows that share an id are taken for the same document.

Chinese, Japanese, Thai and Lao are written without spaces, so each of their characters is a word of its own
here. As it says less than a word, two of them count as one towards ``MIN_WORDS``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .arrays import BASE, Words, hash_spans, mix, pieces
from .columns import fresh_name, read_documents

#: Lines are compared up to one edit from this many words on.
MIN_WORDS = 8
AT = "struct<id:bigint,line:int>"
#: Bits that tell which documents may have lines with variants, 64 to a row: half a million small rows at most.
BITS = 1 << 25
#: Characters of scripts without spaces, and what counts as a word of a line.
UNSPACED = "\u0e00-\u0eff\u3000-\u9fff"
UNIT = re.compile(rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+")


def split_unspaced(words: Words) -> np.ndarray:
    """Make each character of a script without spaces a word, and tell which words are such."""
    data = words.data
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    # These characters take three bytes: E3 to E9 and any two, or E0 and B8 to BB and any one.
    lead = lead[(data[lead] >= 0xE3) | (data[lead] == 0xE0) & (data[lead + 1] >= 0xB8) & (data[lead + 1] <= 0xBB)]
    if not len(lead):
        return np.zeros(len(words), bool)
    after = lead + 3
    starts = np.unique(np.concatenate([words.starts, lead, after[words.inside[after]]]))
    run_ends = words.ends[np.searchsorted(words.ends, starts, "right")]
    words.starts, words.ends = starts, np.minimum(run_ends, np.append(starts[1:], len(data)))
    words.bounds = np.concatenate([[0], np.searchsorted(starts, words.text_ends)])
    return np.isin(starts, lead)


class Lines:
    """The lines of a piece of texts that have a word, or only the long ones, with ``MIN_WORDS``."""

    def __init__(self, texts: pa.Array, only_long: bool = False):
        self.words = Words(texts)
        halves = np.concatenate([[0], np.cumsum(2 - split_unspaced(self.words))])
        self.hashes = self.words.hashes()
        feeds = np.flatnonzero(self.words.data == 10)
        bounds = np.searchsorted(self.words.starts, np.concatenate([[0], feeds + 1]))
        long = np.diff(halves[bounds]) >= 2 * MIN_WORDS
        enough = np.flatnonzero(long if only_long else np.diff(bounds) > 0)
        self.long = long[enough]
        self.first, self.stop = bounds[enough], bounds[enough + 1]
        self.text = self.words.owners()[self.first]
        text_starts = np.concatenate([[0], self.words.text_ends[:-1]])
        self.number = (enough - np.searchsorted(feeds, text_starts)[self.text]).astype(np.int32)

    def halves(self) -> pa.ListArray:
        """Hashes of each line's beginning and end, cut for its own length and for one word less.

        Only long lines have any. The lowest bit is 0 for a beginning, 1 for an end.
        """
        first, stop = self.first[self.long], self.stop[self.long]
        keys = []
        for half in ((stop - first) // 2, (stop - first - 1) // 2):
            for side, start in enumerate((first, stop - half)):
                key = mix(hash_spans(self.hashes, start, start + half) + half.astype(np.uint64))
                keys.append(key & np.uint64(2**64 - 2) | np.uint64(side))
        bounds = np.concatenate([[0], np.cumsum(self.long * len(keys))])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.stack(keys, axis=1).ravel().view(np.int64)))

    def text_of(self, line: int) -> str:
        words = self.words
        return words.data[words.starts[self.first[line]] : words.ends[self.stop[line] - 1]].tobytes().decode()


def variants(words: np.ndarray) -> np.ndarray:
    """The hash of ``words``, then of what remains without the first, the second, and so on."""
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words), BASE, np.uint64)]))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    after = np.concatenate([np.cumsum((words[1:] * powers[:-2])[::-1])[::-1], np.zeros(1, np.uint64)])
    return mix(np.concatenate([before[-1:], before[:-1] + after]))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two lines' words differ by one replaced, added or missing word at most."""
    a, b = (UNIT.findall(line) for line in (a, b))
    short = min(len(a), len(b))
    head = next((k for k in range(short) if a[k] != b[k]), short)
    tail = next((k for k in range(short - head) if a[-1 - k] != b[-1 - k]), short - head)
    return head + tail >= max(len(a), len(b)) - 1


def list_lines(docs: DataFrame) -> DataFrame:
    """Place, hash and half hashes of every line of ``docs (id, text)`` that has a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            lines = Lines(part["text"])
            whole = hash_spans(lines.hashes, lines.first, lines.stop).view(np.int64)
            columns = [part["id"].take(pa.array(lines.text)), pa.array(lines.number), pa.array(whole), lines.halves()]
            yield pa.RecordBatch.from_arrays(columns, ["id", "line", "whole", "halves"])

    return docs.mapInArrow(run, "id long, line int, whole long, halves array<long>")


def outside_shared(n_words: int, sides: int) -> np.ndarray:
    """Places of a line's words outside a half that it shares: its beginning (1), its end (2) or either (3)."""
    half = (n_words - 1) // 2
    return np.arange(half if sides == 1 else 0, n_words - half if sides == 2 else n_words)


def list_variants(docs: DataFrame) -> DataFrame:
    """Variants of the wanted lines of ``docs (id, text, wanted)``, given by number and shared sides.

    ``without`` is the place of the deleted word, -1 for the whole line, which also brings its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            lines = Lines(part["text"], only_long=True)
            wanted = [{one["line"]: one["sides"] for one in some} for some in part["wanted"].to_pylist()]
            keys, without, at, texts = [], [], [], []
            for k, (text, number) in enumerate(zip(lines.text.tolist(), lines.number.tolist(), strict=True)):
                if sides := wanted[text].get(number):
                    words = lines.hashes[lines.first[k] : lines.stop[k]]
                    places = np.append(-1, outside_shared(len(words), sides))
                    keys.append(variants(words)[places + 1])
                    without.append(places)
                    at.append(np.full(len(places), k))
                    texts += [lines.text_of(k), *[None] * (len(places) - 1)]
            if keys:
                at = np.concatenate(at)
                place = pa.StructArray.from_arrays([part["id"].take(pa.array(lines.text[at])), pa.array(lines.number[at])], ["id", "line"])
                columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(without), pa.int32()), place, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "without", "at", "words"])

    return docs.mapInArrow(run, f"key long, without int, at {AT}, words string")


def earlier_neighbours(lines: DataFrame) -> DataFrame:
    """``at`` and ``words`` of each line in ``lines`` (variants) that has an earlier line one edit away."""
    wholes, parts = lines.where("without < 0"), lines.where("without >= 0")
    groups = (
        # The same word deleted from both: replaced. Deleted from one only: added or left out.
        (parts, parts.groupBy("key", "without").agg(F.min("at").alias("other")), ["key", "without"]),
        (parts, wholes.groupBy("key").agg(F.min("at").alias("other")), ["key"]),
        (wholes, parts.groupBy("key").agg(F.min("at").alias("other")), ["key"]),
    )
    found = None
    for some, earliest, on in groups:
        pairs = some.join(earliest, on).where("other < at").select("at", "other")
        found = pairs if found is None else found.union(pairs)
    texts = wholes.select("at", "words")
    nearest = found.groupBy("at").agg(F.min("other").alias("other")).join(texts, "at")
    both = nearest.join(texts.select(F.col("at").alias("other"), F.col("words").alias("other_words")), "other")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["words"].to_pylist(), batch["other_words"].to_pylist(), strict=True)
            yield batch.filter(pa.array([one_edit_apart(a, b) for a, b in pairs], pa.bool_())).select(["at"])

    return both.select("at", "words", "other_words").mapInArrow(confirm, f"at {AT}")


def lines_sharing_halves(distinct: DataFrame) -> DataFrame:
    """For each document ``id``, its lines in ``distinct (at, halves)`` that share a half with another, and which."""
    half = distinct.select("at", F.explode(F.array_distinct("halves")).alias("half"))
    shared = half.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    lines = half.join(shared, "half").groupBy("at").agg(F.bit_or(F.expr("1 + (half & 1)")).cast("int").alias("sides"))
    return lines.groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("at.line", "sides")).alias("wanted"))


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``ids``, and few others: a join then has few texts to move."""
    place = F.pmod(F.xxhash64("id"), F.lit(BITS))
    row, bit = F.shiftright(place, 6).alias("_row"), (place % 64).cast("int").alias("_bit")
    bits = ids.select(row, bit).groupBy("_row").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    placed = docs.select("*", row, bit).join(F.broadcast(bits), "_row")
    return placed.where(F.getbit("_bits", "_bit") == 1).select(docs.columns)


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """``id`` and ``line`` (number in the text, from 0) of every line to remove from ``docs (id, text)``."""
    lines = reliable_checkpoint(list_lines(docs.where("id is not null and text is not null")))
    place = F.struct("id", "line")
    distinct = lines.groupBy("whole").agg(F.min(place).alias("at"), F.first("halves").alias("halves"))
    distinct = reliable_checkpoint(distinct)
    wanted = reliable_checkpoint(lines_sharing_halves(distinct))
    near = earlier_neighbours(reliable_checkpoint(list_variants(likely_among(docs, wanted).join(wanted, "id"))))
    judged = distinct.join(near.select("at", F.lit(True).alias("near")), "at", "left").select("whole", "at", "near")
    every = lines.select("id", "line", "whole").join(judged, "whole")
    return every.where((F.col("at") < F.struct("id", "line")) | F.col("near")).select("id", "line").distinct()


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the repeated lines, and how many went, in ``n_removed``."""
    ids, gone = fresh_name(docs, "_id"), fresh_name(docs, "_gone")
    found = find_repeated_lines(docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")))
    lists = found.groupBy(F.col("id").alias(ids)).agg(F.collect_list("line").alias(gone))
    joined = docs.join(lists, F.col(key).cast("long") == F.col(ids), "left")

    def without_gone(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # A one-element array stands for a local variable: the text is split once.
    kept = F.get(F.transform(F.array(F.split(F.col(text), "\n")), without_gone), F.lit(0))
    kept = F.when(F.col(gone).isNull(), F.col(text)).otherwise(kept)
    return joined.withColumns({text: kept, "n_removed": F.coalesce(F.size(gone), F.lit(0))}).drop(ids, gone)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines that earlier ones already have."""
    return remove_repeated_lines(read_documents(spark, source_dir).select("doc_id", "text"))
