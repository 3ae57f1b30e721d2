"""Cleaning, mixing and encoding a text corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns a table. All but the last keep the columns of ``docs``; each
works on all that the stage before it kept. ``folder`` holds the ``labels`` that the toxicity model learns from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.bpe import encode_documents
from plantwatch.llm.jaccard_join import one_of_each_group
from plantwatch.llm.line_dedup import without_repeated_lines
from plantwatch.llm.mixing import mix_documents
from plantwatch.llm.toxicity import learn_toxicity, score_toxicity
from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably toxic."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, "_toxicity", below=0.3).drop("_toxicity")


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat a line of another document or of the same one; every document stays."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return one_of_each_group(docs, words=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their weights; documents of favoured sources come up to three times."""
    return mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text of the mix, and the text that they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", unique_lines),
    ("near-duplicate documents", unique_documents),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``, each one written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), "corpus")
    return docs
