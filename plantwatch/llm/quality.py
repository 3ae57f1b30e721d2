"""Quality scores: logistic regression on hashed words and word pairs, trained by follow-the-regularised-leader updates.

Punctuation counts as words of its own, so odd marks and their order are seen as well as the words. A text's features are the
shares of its words and pairs; a score is their sparse dot product with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.joins import small_side
from plantwatch.llm.text_arrays import mix64, text_slices, words_of
from plantwatch.llm.toxicity import held_out
from plantwatch.sources.tables import read_table

BITS = 20  # features are hashed to 2^20 weights, one of which is the constant's
SCALE = 20.0  # shares of words are small numbers; this brings a text's features near 1
_MARKS = r"([!-/:-@\[-`{-~]+)"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = np.uint64(1)  # stands for any word that follows itself


class Features(NamedTuple):
    """Hashed features of some texts: those of text ``i`` are ``places[bounds[i]:bounds[i + 1]]``, with repeats."""

    places: np.ndarray
    bounds: np.ndarray


def _features(data: np.ndarray, bounds: np.ndarray) -> Features:
    words = words_of(data, bounds)
    h, first = words.hashes, words.first
    pairs = np.zeros(len(h), dtype=np.uint64)
    pairs[1:] = mix64(np.where(h[1:] == h[:-1], _REPEATED, h[:-1] * _ODD + h[1:]))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    follows = np.ones(len(h), dtype=bool)
    follows[first[:-1][np.diff(first) > 0]] = False  # a text's first word ends no pair
    every = np.stack((h, pairs), axis=1).ravel()
    real = np.stack((np.ones(len(h), dtype=bool), follows), axis=1).ravel()
    counts = np.bincount(text, minlength=len(first) - 1) * 2 - (np.diff(first) > 0)
    places = (every[real] >> np.uint64(64 - BITS)).astype(np.int32)
    return Features(np.maximum(places, 1), np.concatenate(([0], np.cumsum(counts))))


def _feature_slices(column: pa.Array) -> Iterator[tuple[int, int, Features]]:
    for row, end, data, bounds in text_slices(pc.replace_substring_regex(column, _MARKS, r" \1 ")):
        yield row, end, _features(data, bounds)


class Learner:
    """Follow-the-regularised-leader: each weight has its own step size, and weights that the texts don't support stay 0."""

    def __init__(self, step: float = 0.3, smoothing: float = 1.0, sparsity: float = 0.02, shrinkage: float = 0.01):
        self.step, self.smoothing, self.sparsity, self.shrinkage = step, smoothing, sparsity, shrinkage
        self.pull, self.squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[places]
        strength = (self.smoothing + np.sqrt(self.squares[places])) / self.step + self.shrinkage
        return np.where(np.abs(pull) > self.sparsity, (np.sign(pull) * self.sparsity - pull) / strength, 0.0)

    def learn(self, places: np.ndarray, values: np.ndarray, label: float) -> None:
        """One text; ``places`` are different from each other."""
        w = self.weights(places)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        squares = self.squares[places]
        self.pull[places] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.step * w
        self.squares[places] = squares + slope**2


def learn_quality(docs: DataFrame, labels: DataFrame, training_rows: int = 10_000, passes: int = 4) -> np.ndarray:
    """The weights of the classifier.

    ``labels`` has (doc_id, quality); rows with a null in either are ignored, and a document labelled both ways counts as poor. At most ``training_rows`` labelled
    texts, picked by a hash of their ids, are learned from, one after another, in one task; their features are made where the
    texts are. Without labels every text gets the score 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(training_rows)
    rows = docs.select("doc_id", "text").join(small_side(chosen), "doc_id").select("doc_id", F.col("quality").cast("double").alias("quality"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, found in _feature_slices(batch.column(2)):
                places, values = [], []
                for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
                    own, times = np.unique(found.places[a:b], return_counts=True)
                    places.append(np.insert(own, 0, 0))
                    values.append(np.insert(times * (SCALE / max(1, b - a)), 0, 1.0).astype(np.float32))
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                    ["doc_id", "quality", "places", "features"],
                )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            for k, label in enumerate(batch.column(0).to_pylist()):
                texts.append((batch.column(1)[k].values.to_numpy(), batch.column(2)[k].values.to_numpy(), label))
        learner = Learner()
        for _ in range(passes):
            for text in texts:
                learner.learn(*text)
        weights = learner.weights()
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"place": at.astype(np.int32), "weight": weights[at]})

    counted = rows.mapInArrow(count, "doc_id long, quality double, places array<int>, features array<float>")
    ordered = counted.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "quality").select("quality", "places", "features")
    learned = ordered.mapInArrow(train, "place int, weight double").toPandas()
    weights = np.zeros(1 << BITS)
    weights[learned["place"].to_numpy(int)] = learned["weight"].to_numpy(float)
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """``docs`` with a column for the probability that the text is good; a column of that name is replaced.

    Null, empty and wordless texts get the score of a text about which nothing is known.
    """
    names = [c for c in docs.columns if c != column]
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            total = np.full(len(batch), float(known[0]))
            for row, end, found in _feature_slices(batch.column(names.index("text"))):
                upto = np.concatenate(([0.0], np.cumsum(known[found.places], dtype=float)))[found.bounds]
                total[row:end] += np.diff(upto) * SCALE / np.maximum(1, np.diff(found.bounds))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], [*names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != column)
    return docs.select(names).mapInArrow(score, f"{fields}, `{column}` double")


def quality_of_documents(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from the labels of documents that aren't held out.

    Returns doc_id, held_out, score and predicted (1 if the score is at least ``threshold``).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
