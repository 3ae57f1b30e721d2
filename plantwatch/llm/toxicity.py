"""Toxicity scores from two Kneser-Ney language models, one for toxic and one for ordinary texts.

Both models discount the counts of words in their own labelled texts and give the
freed probability to shared lower orders: the word's first letters, and then
the counts of both classes together. A word that only the shared counts know is equally
likely under both, so rare words say nothing. A text's score rests on its most
toxic passage: the difference of the two log-likelihoods, divided by the passage's length.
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
from plantwatch.llm.text_arrays import words_of
from plantwatch.llm.word_table import distinct_words
from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage

DISCOUNT = 0.75
STEM_LETTERS = 4
PASSAGE_WORDS = 4


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios of all known terms, and the weights that turn them into a probability."""

    terms: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray  # constant, worst passage, whole text


def _hashes(terms: list[str]) -> np.ndarray:
    data = np.frombuffer("\n".join(terms).encode(), dtype=np.uint8)
    return words_of(data, np.array([0, len(data)])).hashes.view(np.int64)


def _letters_only(column: pa.Array) -> pa.Array:
    """Texts with a space for everything between runs of letters and their accents, so that each run is a word."""
    return pc.replace_substring_regex(column, r"[^\pL\pM]+", " ")


def _terms(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word in lower case, and of its stem: the first few letters."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found = b"\n".join(words).decode("utf-8", "replace").lower().split("\n")
    return _hashes(found), _hashes([t[:STEM_LETTERS] + "-" for t in found])


def _counted(docs: DataFrame) -> DataFrame:
    """(term, stem, toxic, ordinary, contexts) from labelled texts (text, toxic), summed for each run of texts.

    ``contexts`` has a bit for each of 64 groups of words that came right before the term. Copies of a text add counts but no contexts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for words, runs in distinct_words(_letters_only(batch.column(0))):
                term, stem = _terms(words)
                group = np.uint64(1) << (term.view(np.uint64) >> np.uint64(58))
                counts = np.zeros((2, len(words)), dtype=np.int64)
                contexts = np.zeros(len(words), dtype=np.uint64)
                for run in runs:
                    toxic = np.repeat(labels[run.begin : run.end], np.diff(run.first))
                    counts += [np.bincount(run.words[toxic == k], minlength=len(words)) for k in (1, 0)]
                    np.bitwise_or.at(contexts, run.words[1:], group[run.words[:-1]])
                yield pa.RecordBatch.from_pydict(
                    {"term": term, "stem": stem, "toxic": counts[0], "ordinary": counts[1], "contexts": contexts.view(np.int64)}
                )

    return docs.select("text", "toxic").mapInArrow(count, "term long, stem long, toxic long, ordinary long, contexts long")


def _smoothed(own: str, total, kinds, shared):
    """Kneser-Ney estimate: discounted count, plus the freed share times the shared estimate."""
    return (F.greatest(F.col(own) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * shared) / total


def _ratios(docs: DataFrame, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    sums = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.bit_or("contexts").alias("contexts")]
    words = cut_lineage(_counted(docs).groupBy("term", "stem").agg(*sums), "term-counts")
    stems = cut_lineage(words.groupBy("stem").agg(*sums), "stem-counts")
    size = [F.sum("toxic"), F.sum("ordinary"), F.count_if(F.col("toxic") > 0), F.count_if(F.col("ordinary") > 0)]
    toxic, ordinary, toxic_words, ordinary_words = words.agg(*size).first()
    _, _, toxic_stems, ordinary_stems = stems.agg(*size).first()
    if not toxic or not ordinary:
        return np.empty(0, np.int64), np.empty(0)
    both = F.col("toxic") + F.col("ordinary")
    shared = both / F.lit(float(toxic + ordinary))
    stems = stems.select(
        "stem",
        both.alias("stem_count"),
        _smoothed("toxic", toxic, toxic_stems, shared).alias("stem_toxic"),
        _smoothed("ordinary", ordinary, ordinary_stems, shared).alias("stem_ordinary"),
        (F.bit_count("contexts") >= contexts).alias("stem_known"),
    ).withColumn("stem_ratio", F.when(F.col("stem_known"), F.log(F.col("stem_toxic") / F.col("stem_ordinary"))).otherwise(0.0))
    inner = both / F.col("stem_count")
    ratio = F.log(
        _smoothed("toxic", toxic, toxic_words, F.col("stem_toxic") * inner) / _smoothed("ordinary", ordinary, ordinary_words, F.col("stem_ordinary") * inner)
    )
    known = words.where(F.bit_count("contexts") >= contexts).join(stems, "stem").select("term", ratio.alias("ratio"))
    # A stem stands in for words that aren't listed.
    rows = known.select("term", "ratio").union(stems.where("stem_known").select("stem", "stem_ratio")).toPandas()
    rows = rows.drop_duplicates("term").sort_values("term")
    return rows["term"].to_numpy(np.int64), rows["ratio"].to_numpy(float)


def _features(column: pa.Array, terms: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """For each text: the mean log-likelihood ratio of its most toxic passage, and of the whole text."""
    out = np.zeros((len(column), 2))
    keys, values = np.append(terms, np.iinfo(np.int64).max), np.append(ratios, 0.0)
    for words, runs in distinct_words(_letters_only(column)):
        term, stem = _terms(words)
        at, at_stem = np.searchsorted(keys, term), np.searchsorted(keys, stem)
        ratio = np.where(keys[at] == term, values[at], np.where(keys[at_stem] == stem, values[at_stem], 0.0))
        for run in runs:
            upto = np.concatenate(([0.0], np.cumsum(ratio[run.words])))
            for row, first, after in zip(range(run.begin, run.end), run.first[:-1].tolist(), run.first[1:].tolist(), strict=True):
                if after > first:
                    size = min(PASSAGE_WORDS, after - first)
                    out[row] = (upto[first + size : after + 1] - upto[first : after + 1 - size]).max() / size, (upto[after] - upto[first]) / (after - first)
    return out


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a little shrinkage."""
    x = np.column_stack((np.ones(len(features)), features))
    w = np.zeros(x.shape[1])
    shrink = np.diag([1e-3, 0.02, 0.02])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, x.T @ (toxic - p) - shrink @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, contexts: int = 3, calibration_rows: int = 20_000) -> ToxicityModel:
    """Fit the two models on all labelled texts.

    ``labels`` has (doc_id, toxic); rows with a null in either are ignored, and a document labelled both ways counts as toxic. Words
    and stems seen after fewer than ``contexts`` kinds of words are left to the shared counts. The model lists all
    others, however many there are, and its last step, the probability, is fitted on at most ``calibration_rows`` labelled texts. Without labels of
    both classes every text gets the same score.
    """
    labels = cut_lineage(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels")
    labelled = docs.select("doc_id", "text").join(small_side(labels), "doc_id")
    known, ratios = _ratios(labelled, contexts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst, whole = _features(batch.column(0), known, ratios).T
            yield pa.RecordBatch.from_pydict({"worst": worst, "whole": whole, "toxic": batch.column(1)})

    sample = labels.orderBy(F.xxhash64("doc_id")).limit(calibration_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("double"))
    seen = rows.mapInArrow(describe, "worst double, whole double, toxic double").toPandas().to_numpy()
    return ToxicityModel(known, ratios, _fit(seen[:, :2], seen[:, 2]) if len(seen) else np.array([-3.0, 0.0, 0.0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score", below: float | None = None) -> DataFrame:
    """``docs`` with a column for the probability that the text is toxic; only rows with a score under ``below``, if given.

    Null, empty and wordless texts get the score of a text that says nothing either way. A column of ``docs`` with the new column's name is replaced.
    """
    docs = docs.drop(column)
    names, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, ratios, weights = shared.value
        for batch in batches:
            features = _features(batch.column(names.index("text")), terms, ratios)
            p = 1 / (1 + np.exp(-(weights[0] + features @ weights[1:])))
            scored = pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], [*names, column])
            yield scored if below is None else scored.filter(pa.array(p < below))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, `{column}` double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def toxicity_of_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, learned from the labels of documents that aren't held out.

    Returns doc_id, held_out, score and predicted (1 if the score is at least ``threshold``).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
