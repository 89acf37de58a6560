"""Words that differ by one letter, grouped under the far more frequent form.

Words are runs of the letters a-z, A-Z (taken as a-z) and U+00C0 to U+00FF. Two are near if one inserted,
deleted or replaced letter turns one into the other. One such edit changes the squared distance of their
letter counts by two at most, so products of blocks of letter counts, which give these distances for all
pairs of two blocks at once, leave few pairs whose letters must be compared.

Words are put in cells by how many letters they have of each of four kinds. Near words are in the same
cell or in adjacent ones, and cells with many words are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .arrays import LOWER, Words, pieces
from .meetings import meetings

#: The letters above ASCII are two bytes in UTF-8, of which this is the first.
LEAD = 0xC3
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
KINDS = 4
#: Letters held by a task for one cell, on average, and words compared with them at once.
HELD, BLOCK = 1 << 17, 256
#: Columns of letter counts. Letters that share one lie closer, so no near pair is lost.
COLUMNS = 96


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters."""
    inside = ((data | 32) >= 97) & ((data | 32) <= 122) | (data == LEAD)
    inside[1:] |= data[:-1] == LEAD
    return inside


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, rarest: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with enough letters and occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text", 8 << 20):
            words = Words(part["text"], letters)
            sizes = words.ends - words.starts
            twos = np.append(0, np.cumsum(words.data == LEAD))
            long = sizes - (twos[words.ends] - twos[words.starts]) >= shortest
            data = LOWER[words.data[words.inside][np.repeat(long, sizes)]]
            offsets = np.append(0, np.cumsum(sizes[long])).astype(np.int64)
            found = pa.Array.from_buffers(pa.large_string(), int(long.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            counts = found.value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


class Spelt(NamedTuple):
    """Some words: as they are, their letters' code points, how often each letter is in them, and their own columns."""

    words: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    squares: np.ndarray
    rows: pa.RecordBatch

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Spelt:
        words = np.array(rows["word"].to_pylist(), dtype=np.str_)
        codes = words.view(np.uint32).reshape(len(words), -1)
        row, place = np.nonzero(codes)
        cells = row * COLUMNS + codes[row, place] % COLUMNS
        counts = np.bincount(cells, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS)
        exact = np.float32 if codes.shape[1] < 2000 else np.float64
        return cls(words, codes, counts.astype(exact), (counts**2).sum(axis=1), rows)


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced code point turns each row of ``left`` into that of ``right``.

    Rows end in zeros.
    """
    width = max(left.shape[1], right.shape[1]) + 1
    left, right = (np.pad(side, ((0, 0), (0, width - side.shape[1]))) for side in (left, right))
    differ = left != right
    first = differ.argmax(axis=1)[:, None]
    after = np.arange(width - 1) >= first
    longer, shorter = (((a[:, 1:] != b[:, :-1]) & after).any(axis=1) for a, b in ((left, right), (right, left)))
    return differ.any(axis=1) & ((differ.sum(axis=1) == 1) | ~longer | ~shorter)


def near_pairs(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two near words of ``words`` (distinct ``word``, ``n``), both ways."""
    kinds = [LETTERS[k::KINDS] for k in range(1, KINDS)]
    counts = [F.length("word") - F.length(F.translate("word", kind, "")) for kind in kinds]
    cell = F.array(F.length("word") - sum(counts), *counts)
    placed = words.select("word", "n", cell.alias("cell"))
    n_letters = F.sum(F.length("word"))
    parts = placed.groupBy("cell").agg((F.floor(n_letters / HELD) + 1).cast("int").alias("parts"))
    # From each cell to itself and to one of every two that are adjacent: a letter more, or one of another kind.
    unit = np.eye(KINDS, dtype=int)
    steps = [0 * unit[0], *unit, *(a - b for a, b in combinations(unit, 2))]
    moves = F.array(*(F.struct(F.lit(k == 0).alias("same"), F.array(*map(F.lit, step.tolist())).alias("by")) for k, step in enumerate(steps)))
    visits = placed.select("word", "n", "cell", F.explode(moves).alias("move")).select(
        "word", "n", F.zip_with("cell", "move.by", lambda a, b: a + b).alias("cell"), "move.same"
    )
    group = lambda part: F.concat_ws(",", F.array_join("cell", ","), part.cast("string")).alias("group")
    held = placed.join(parts, "cell").select(group(F.pmod(F.xxhash64("word"), "parts")), F.lit(False).alias("asks"), "word", "n", F.lit(False).alias("same"))
    every = visits.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = held.union(every.select(group(F.col("part")), F.lit(True), "word", "n", "same"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for there, rows in meetings(batches, Spelt.of, BLOCK):
            here = Spelt.of(rows)
            apart = here.squares[:, None] + there.squares - 2 * (here.counts @ there.counts.T)
            a, b = np.nonzero(apart <= 2)
            once = ~rows["same"].to_numpy(zero_copy_only=False)[a] | (here.words[a] < there.words[b])
            a, b = a[once], b[once]
            near = one_edit_apart(here.codes[a], there.codes[b])
            a, b = pa.array(a[near]), pa.array(b[near])
            left, right = rows.select(["word", "n"]).take(a), there.rows.select(["word", "n"]).take(b)
            for one, other in ((left, right), (right, left)):
                yield pa.RecordBatch.from_arrays([one["word"], other["word"], other["n"]], ["word", "near", "near_n"])

    return dealt.repartition("group").sortWithinPartitions("group", "asks").mapInArrow(run, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends; each pass doubles the steps taken."""
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = reliable_checkpoint(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if roots.where("further IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("further")


def group_variants(docs: DataFrame, text: str = "text", shortest: int = 6, rarest: int = 5, times: int = 5) -> DataFrame:
    """One row for each ``word`` of at least ``shortest`` letters that occurs ``rarest`` times or more.

    ``n`` counts its occurrences and ``n_near`` its near words. ``form`` is the most frequent of these (the
    first in code-point order, if several are), with ``form_n`` occurrences, if it is at least ``times`` as
    frequent as the word; else both are NULL. ``root`` is the last form on the way from form to form, or
    the word itself. NULL and empty texts have no words; every row of ``docs`` counts, repeated ones too.
    """
    words = reliable_checkpoint(count_words(docs, text, shortest, rarest))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= times * F.col("n")
    judged = reliable_checkpoint(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ))
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
