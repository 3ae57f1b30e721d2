"""Exact duplicate texts: frequent texts are found first and settled without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage


def exact_duplicates(docs: DataFrame, frequent: int = 1000, tracked: int = 65536) -> DataFrame:
    """Mark, among documents with the same text, the one that stays: the largest ``doc_id``.

    A Misra-Gries style summary with ``tracked`` counters finds up to ``frequent`` digests that may be
    common. Their true counts and winners are computed exactly and broadcast (never more than
    ``frequent`` rows), so their copies are settled where they are read. All other digests have at most a
    small share of the rows each and are grouped by an ordinary shuffle. Texts are compared by SHA-256
    of their UTF-8 bytes, read once.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256. A null text counts as an
    empty one. Rows without a doc_id never win unless the whole group has none; rows that repeat the
    winner's doc_id are all marked kept. Other columns are ignored. An empty table gives no rows.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    rows = cut_lineage(docs.select("doc_id", digest.alias("digest")), "digests")
    best = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    common = (
        rows.agg(F.expr(f"approx_top_k(hex(digest), {frequent}, {tracked})").alias("top"))
        .select(F.explode("top").alias("top"))
        .where("top.count > 1")
        .select(F.unhex("top.item").alias("digest"))
    )
    winners = cut_lineage(rows.join(F.broadcast(common), "digest").groupBy("digest").agg(*best), "winners")
    seen = F.broadcast(winners)
    rest = rows.join(seen, "digest", "left_anti")
    settled = rows.join(seen, "digest").unionByName(rest.join(rest.groupBy("digest").agg(*best), "digest"))
    return settled.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table of ``folder``."""
    return exact_duplicates(read_table(spark, folder, "documents"))


#: The same result, for DuckDB over a view named documents.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
