"""A quality classifier that learns from few labels by co-training.

Two classifiers look at different sides of a document: one at the words of its text, one at its
metadata (source, language, length). Both start from the labelled documents. In each round either one
labels all the other documents that it is sure of, and the other learns from those labels too. In the end
both scores are calibrated and combined on labelled documents kept apart from training, and every document
is scored.

The labelled documents are a bounded sample, ``MAX_LABELLED`` chosen by the hash of their ids. Each round
passes over all others and only counts, for each feature, the documents taken for good and for bad, so what
is brought together has the same size for any corpus. Those counts say where a feature's weight starts from
and is drawn to; the labelled documents then correct it.
NULL and empty texts are scored by their lack of words. With labels of one kind only, or none, every
document gets the same score: the share of good ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import Words, hash_spans, mix, pieces
from .columns import read_documents

MAX_LABELLED = 10_000
ROUNDS = 3
#: A pseudo-label is passed on only if its classifier gives it at least this probability.
SURE = 0.97
SIZE = 1 << 17
#: How many standard errors a feature's log ratio must be from zero to count.
CLEAR = 3.5
#: With few labels hardly any feature is that clear: then this many of the clearest count.
LEAST = 200
METADATA = ("source", "lang", "length")
U = np.uint64


class Features(NamedTuple):
    """The features present in each row: ``index[bounds[i]:bounds[i + 1]]`` belong to row ``i``."""

    index: np.ndarray
    bounds: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each row's weights."""
        return np.diff(np.concatenate([[0.0], np.cumsum(weights[self.index], dtype=np.float64)])[self.bounds])

    def rows(self, chosen: np.ndarray) -> Features:
        sizes = np.diff(self.bounds)[chosen]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        index = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1][chosen] - bounds[:-1], sizes)
        return Features(self.index[index], bounds)


def collect_features(owners: np.ndarray, hashes: np.ndarray, rows: int) -> Features:
    codes = np.unique(owners.astype(U) << U(32) | hashes % U(SIZE))
    return Features((codes & U(0xFFFFFFFF)).astype(np.int32), np.searchsorted(codes >> U(32), np.arange(rows + 1).astype(U)))


def text_features(texts: pa.Array) -> Features:
    """Words without case, word endings, words in capitals, and how much the text repeats itself."""
    words = Words(texts)
    owners, each = words.owners(), words.hashes(lower=True)
    tails = hash_spans(words.data.astype(U) + U(1), np.maximum(words.ends - 2, words.starts), words.ends)
    small = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
    large = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])
    loud = (small[words.ends] == small[words.starts]) & (large[words.ends] - large[words.starts] > 1)
    rows, sizes = len(texts), np.diff(words.bounds)
    distinct = np.bincount((np.unique(owners.astype(U) << U(40) | each >> U(24)) >> U(40)).astype(np.int64), minlength=rows)
    variety = np.where(sizes > 0, 10 * distinct // np.maximum(sizes, 1), 11)
    loudness = 10 * np.bincount(owners, loud, rows).astype(np.int64) // np.maximum(sizes, 1)
    whole = np.arange(rows)
    owners = np.concatenate([owners, owners, whole, whole])
    return collect_features(owners, np.concatenate([each, mix(tails + U(1)), mix(variety.astype(U)), mix(loudness.astype(U) + U(100))]), rows)


def metadata_features(batch: pa.RecordBatch) -> Features:
    hashes = []
    for number, name in enumerate(METADATA):
        values = Words(pa.array([f"{number}={value}".replace(" ", "_") for value in batch[name].to_pylist()], pa.string()))
        hashes.append(hash_spans(values.data.astype(U) + U(1), np.concatenate([[0], values.text_ends[:-1]]), values.text_ends))
    rows = np.arange(len(batch))
    return collect_features(np.tile(rows, len(METADATA)), np.concatenate(hashes), len(rows))


def count_rows(features: Features, chosen: np.ndarray) -> np.ndarray:
    """In how many of the ``chosen`` rows each feature is present, and last the number of these rows."""
    owner = np.repeat(np.arange(len(chosen)), np.diff(features.bounds))
    return np.append(np.bincount(features.index[chosen[owner]], minlength=SIZE), chosen.sum())


def fit(features: Features, good: np.ndarray, others: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression on the features that fall clearly unevenly on good and bad rows.

    ``others`` has the counts of further bad and good rows, which are known by their counts alone.

    Most words of a long text say nothing about it. Leaving them out keeps their chance weights from
    drowning the few words that do.
    """
    owner = np.repeat(np.arange(len(good)), np.diff(features.bounds))
    with_bad, with_good = (count_rows(features, good == kind) + others[kind] + 0.5 for kind in (0, 1))
    ratio = (np.log(with_good / (with_good[-1] + 0.5)) - np.log(with_bad / (with_bad[-1] + 0.5)))[:-1]
    clear = np.abs(ratio) / np.sqrt(1 / with_good + 1 / with_bad)[:-1]
    telling = clear >= min(CLEAR, np.partition(clear, -LEAST)[-LEAST])
    used = telling[features.index]
    index, owner = features.index[used], owner[used]
    start = np.where(telling, ratio / 4, 0.0)
    weights, speed, bias = start, np.full(SIZE, 1e-8), 0.0
    for _ in range(steps):
        error = good - sigmoid(np.bincount(owner, weights[index], len(good)) + bias)
        slope = np.bincount(index, error[owner], SIZE) - 0.1 * (weights - start)
        speed += slope**2
        weights = weights + 0.3 * slope / np.sqrt(speed)
        bias += 2 * error.mean()
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on a few score columns and a constant, by Newton's method."""
    columns = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(columns.shape[1])
    for _ in range(30):
        chance = sigmoid(columns @ weights)
        curve = (columns * (chance * (1 - chance))[:, None]).T @ columns + 1e-2 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, columns.T @ (good - chance) - 1e-2 * weights)
    return weights


class Model(NamedTuple):
    """The weights of both views and how their scores combine."""

    text: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray

    def probabilities(self, text: Features, metadata: Features) -> np.ndarray:
        columns = np.column_stack([text.scores(self.text), metadata.scores(self.metadata), np.ones(len(text.bounds) - 1)])
        return sigmoid(columns @ self.combine)


def co_train(text: Features, metadata: Features, good: np.ndarray, teach: Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]) -> Model:
    """Train both views on rows whose ``good`` is 1 or 0.

    ``teach`` takes the weights of both views and how each one's scores become probabilities. It returns
    what either learns from the other's sure labels: by view and label, the counts of ``count_rows``.
    """
    mixed = np.random.default_rng(1).permutation(len(good))
    apart, taught = np.sort(mixed[::4]), np.sort(np.delete(mixed, np.s_[::4]))
    if len(set(good[taught])) < 2 or len(set(good[apart])) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(SIZE), np.zeros(SIZE), np.array([0.0, 0.0, np.log(share / (1 - share))]))
    views = [text, metadata]
    lessons = np.zeros((2, 2, SIZE + 1), np.int64)
    for turn in range(ROUNDS):
        weights = [fit(view.rows(taught), good[taught], lesson) for view, lesson in zip(views, lessons, strict=True)]
        scores = np.column_stack([view.scores(w) for view, w in zip(views, weights, strict=True)])
        if turn < ROUNDS - 1:
            lessons = teach(weights, [calibrate(scores[apart, k, None], good[apart]) for k in range(2)])
    return Model(*weights, calibrate(scores[apart], good[apart]))


def count_sure_labels(docs: DataFrame, known: dict, weights: list[np.ndarray], chances: list[np.ndarray]) -> np.ndarray:
    """What either view learns from the other's sure labels of all ``docs`` (plain columns) but the ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, SIZE + 1), np.int64)
        others = (batch.filter(pa.array([key not in known for key in batch["id"].to_pylist()], pa.bool_())) for batch in batches)
        for part in pieces(others, "text"):
            views = [text_features(part["text"]), metadata_features(part)]
            for k, view in enumerate(views):
                chance = sigmoid(np.column_stack([view.scores(weights[k]), np.ones(len(part))]) @ chances[k])
                for kind, sure in enumerate((1 - chance >= SURE, chance >= SURE)):
                    counts[1 - k, kind] += count_rows(views[1 - k], sure)
        flat = counts.ravel()
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat[place])], ["place", "n"])

    sums = docs.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * 2 * (SIZE + 1), np.int64)
    counts[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return counts.reshape(2, 2, SIZE + 1)


def plain_columns(docs: DataFrame) -> DataFrame:
    """``id``, ``text`` and the metadata of documents; a document's length counts in doublings."""
    length = F.floor(F.log2(F.coalesce(F.length("text"), F.lit(0)) + 1)).cast("string").alias("length")
    return docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"), "source", "lang", length)


def sample(keys: DataFrame, most: int) -> list:
    """At most ``most`` rows, chosen by the hash of their ``doc_id``."""
    return keys.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs`` and ``labels (doc_id, good)``, ``good`` being a boolean."""
    known = {row["doc_id"]: int(row["good"]) for row in sample(labels.where("good is not null").groupBy("doc_id").agg(F.min("good").alias("good")), MAX_LABELLED)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (batch.filter(pa.array([key in known for key in batch["id"].to_pylist()], pa.bool_())) for batch in batches)
        for part in pieces(some, "text"):
            columns = [part["id"]]
            for found in (text_features(part["text"]), metadata_features(part)):
                columns.append(pa.array([found.index[a:b].tobytes() for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "metadata"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    plain = plain_columns(docs)
    rows = sorted(plain.mapInArrow(run, f"id {kind}, text binary, metadata binary").collect())

    def joined(name: str) -> Features:
        parts = [np.frombuffer(row[name], np.int32) for row in rows]
        return Features(np.concatenate([np.zeros(0, np.int32), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64))

    good = np.array([known[row["id"]] for row in rows], np.int64)
    return co_train(joined("text"), joined("metadata"), good, partial(count_sure_labels, plain, known))


def score_documents(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """``doc_id``, the probability ``score`` that the document is good, and ``kept``: at least ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            scores = model.probabilities(text_features(part["text"]), metadata_features(part))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(scores), pa.array(scores >= limit)], ["doc_id", "score", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return plain_columns(docs).mapInArrow(run, f"doc_id {kind}, score double, kept boolean")


def good_label() -> Column:
    """A labelled document is good if its quality is and it isn't toxic."""
    return (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of being good and whether to keep it, learnt from the labels."""
    docs = read_documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", good_label().alias("good"))
    return score_documents(docs, train(docs, labels))
