"""Mixing text sources to target weights.

Each source is cut into blocks of documents in a random but repeatable order. A
source's target says how many of its blocks the mix takes, some of them more than
once. A splitting tree deals these block quotas out among the output shards: at
each node, the left half draws its share of every source's blocks from a
multivariate hypergeometric distribution, so the totals stay exact and each
shard is a fair sample of the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
_PLAN = (
    "source string, block int, source_size long, target double, shards array<int>, "
    "partial_shard int, last_place long, extra_places array<long>, all_shards int"
)
SHARD_WORDS = 50_000_000  # in a shard of a large mix, about 300 MB of text
POOL = 256  # documents of a source from which its last words are picked


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order (null last) get ``weights`` in turn and share the total size by weight. No target
    exceeds ``most`` times its source's size; what is over goes to the other sources by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    free, left = order, float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = [s for s in free if share * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free = [s for s in free if s not in target]
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal block ``quotas`` (one per source) out to ``shards`` rows whose column sums are the quotas."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate((split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)))


def _place(seed: int):
    # A document's place in the random order of its source.
    return F.xxhash64(F.lit(seed), "doc_id")


def _block(blocks: int, seed: int):
    return F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(blocks)).cast("int")


def _sized(docs: DataFrame, blocks: int, seed: int) -> DataFrame:
    """(doc_id, source, size, block, place) for every document: narrow rows, the text is read once."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), _block(blocks, seed).alias("block"), _place(seed).alias("place"))


def _deal(spark: SparkSession, sized: DataFrame, weights, most: float, shards: int | None, seed: int) -> tuple[DataFrame, int]:
    """Which shards each block goes to, and where in its order a source's last, partly taken block ends; and the number of shards.

    Only sums for each source and block reach the driver: the number of sources times ``blocks`` at most.
    """
    blocks: dict[str | None, list[tuple[int, int]]] = {}
    documents: dict[str | None, int] = {}
    for r in sized.groupBy("source", "block").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect():
        blocks.setdefault(r.source, []).append((r.block, r.size))
        documents[r.source] = documents.get(r.source, 0) + r.documents
    sizes = {s: sum(n for _, n in b) for s, b in blocks.items()}
    shards = shards or max(64, sum(sizes.values()) // SHARD_WORDS)
    targets = source_targets(sizes, weights, most)
    order = sorted(blocks, key=lambda s: (s is None, s or ""))
    rng = np.random.default_rng(seed)
    draws: list[list[int]] = []  # by source: the block of each draw, in the order in which shards take them
    partial: list[tuple] = []
    for source in order:
        own = sorted(blocks[source])
        permuted = [own[i] for i in rng.permutation(len(own))]
        rounds, left = divmod(targets[source], sizes[source]) if sizes[source] else (0, 0.0)
        taken = [b for _ in range(int(rounds)) for b, _ in permuted]
        if documents[source] <= POOL and left > 0:
            partial.append((source, None, float(left)))  # so few documents are picked one by one
            permuted = []
        for b, n in permuted:
            if left <= 0:
                break
            if n > left:
                partial.append((source, b, float(left)))
                taken.append(b)
                break
            taken.append(b)
            left -= n
        draws.append(taken)
    dealt = split_quotas(np.array([len(d) for d in draws], dtype=np.int64), shards, rng)
    rows, cut_at = [], {(s, b): left for s, b, left in partial}
    for k, source in enumerate(order):
        shard_of = np.repeat(np.arange(shards), dealt[:, k]).tolist()
        goes: dict[int, list[int]] = {b: [] for b, _ in blocks[source]}
        for b, shard in zip(draws[k], shard_of, strict=True):
            goes[b].append(shard)
        for b, to in goes.items():
            # The last draw of a partly taken block is the partial one.
            last = to.pop() if (source, b) in cut_at else None
            rows.append([source, b, sizes[source], targets[source], to, last, None, None, shards])
    ends = _last_places(spark, sized, partial)
    for row in rows:
        if (row[0], row[1]) in cut_at:
            row[6] = ends.get(row[0], (None, 0))[0]
    missing = [(s, left - ends.get(s, (None, 0))[1], int(targets[s] // sizes[s])) for s, _, left in partial]
    extra = _fillers(spark, _with_shards(sized, spark.createDataFrame(rows, _PLAN), F.col("block"), F.col("place")), missing)
    for row in rows:
        row[7] = extra.get(row[0])
    return spark.createDataFrame(rows, _PLAN), shards


def _last_places(spark: SparkSession, sized: DataFrame, partial: list[tuple]) -> dict:
    """For each source, the last place of its partly taken block that still fits, and the words up to there."""
    edges = spark.createDataFrame(partial, "source string, block int, left double")
    inside = sized.join(F.broadcast(edges), sized.source.eqNullSafe(edges.source) & (sized.block == edges.block)).select(
        sized.source, "place", "size", "left"
    )
    by_place = inside.groupBy("source", "place", "left").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    fits = by_place.withColumn("upto", upto).where("upto <= left")
    return {r.source: (r.place, r.upto) for r in fits.groupBy("source").agg(F.max("place").alias("place"), F.max("upto").alias("upto")).collect()}


def closest_sum(sizes: Sequence[int], wanted: float) -> list[int]:
    """Which of the ``sizes`` add up most nearly to ``wanted``: their numbers. Each bit of a whole number stands for a sum that can be reached."""
    limit = (1 << int(2 * wanted) + 1) - 1
    reached = [1]
    for size in sizes:
        reached.append((reached[-1] | reached[-1] << size) & limit)
    middle = round(wanted)
    total = next(t for gap in range(middle + 1) for t in (middle - gap, middle + gap) if reached[-1] >> t & 1)
    picked = []
    for k in range(len(sizes), 0, -1):
        if not reached[k - 1] >> total & 1:
            picked.append(k - 1)
            total -= sizes[k - 1]
    return picked


def _fillers(spark: SparkSession, dealt: DataFrame, missing: list[tuple]) -> dict:
    """For each source, the places of more documents, not taken in the last round, that together best fill what is missing.

    They are picked from ``POOL`` documents that aren't too long, in one task for each source.
    """
    gaps = spark.createDataFrame([m for m in missing if m[1] >= 1], "gap_source string, gap double, rounds int")
    free = dealt.join(F.broadcast(gaps), F.col("source").eqNullSafe(F.col("gap_source"))).where((F.size("_to") == F.col("rounds")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
    pool = free.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("place"))).where(F.col("rank") <= POOL)

    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        picked = closest_sum(rows["size"].tolist(), rows["gap"].iloc[0])
        return pd.DataFrame({"source": [rows["source"].iloc[0]], "places": [rows["place"].iloc[picked].tolist()]})

    found = pool.select("source", "place", "size", "gap", "rank").groupBy("source").applyInPandas(pick, "source string, places array<long>")
    return {r.source: r.places for r in found.collect()}


def _with_shards(rows: DataFrame, plan: DataFrame, block, place) -> DataFrame:
    """Add the plan's columns and ``_to``, the shards that get the document: one entry for each time the mix takes it."""
    plan = plan.select(*(F.col(c).alias(f"_{c}") for c in plan.columns))
    joined = rows.withColumns({"_b": block, "_p": place}).join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_b") == F.col("_block")), "left"
    )
    none = F.array().cast("array<int>")
    last = F.when(F.col("_p") <= F.col("_last_place"), F.array("_partial_shard")).otherwise(none)
    extra = F.when(F.array_contains("_extra_places", F.col("_p")), F.array(F.pmod("_p", "_all_shards").cast("int"))).otherwise(none)
    return joined.withColumn("_to", F.concat("_shards", last, extra))


def mix_quotas(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, shards: int | None = None, blocks: int = 256, seed: int = 7) -> DataFrame:
    """How often the mix takes each document, and into which shards.

    Returns one row per input row: doc_id, size (words), source_size, target (words wanted of its source), taken (words taken,
    repeats counted) and shards (one entry for each time). Null texts have size 0. A null source is a source of its own.
    The same table gives the same mix. An empty table gives no rows. Rows that repeat a doc_id are taken alike.
    """
    spark = docs.sparkSession
    sized = cut_lineage(_sized(docs, blocks, seed), "sizes")
    plan, _ = _deal(spark, sized, weights, most, shards, seed)
    mixed = _with_shards(sized, plan, F.col("block"), F.col("place"))
    return mixed.select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("size") * F.size("_to")).alias("taken"), F.col("_to").alias("shards"),
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, shards: int | None = None, blocks: int = 256, seed: int = 7) -> DataFrame:
    """The mixed corpus itself: ``docs`` with each document as often as :func:`mix_quotas` says, in shuffled shards.

    The columns of ``docs`` are kept, whatever their names. ``shards`` follows from the size of the mix if it isn't given. Each output partition holds whole shards, and every shard is shuffled within.
    """
    sized = cut_lineage(_sized(docs, blocks, seed), "sizes")
    plan, shards = _deal(docs.sparkSession, sized, weights, most, shards, seed)
    # The rows travel as one column, so their names can't clash with those of the plan.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source")
    copies = _with_shards(rows, plan, _block(blocks, seed), _place(seed)).select("row", "doc_id", F.posexplode("_to").alias("_copy", "_shard"))
    order = F.xxhash64(F.lit(seed + 2), "doc_id", "_copy")
    return copies.repartition(shards, "_shard").sortWithinPartitions("_shard", order).select(*(F.col("row")[c].alias(c) for c in docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of the whole ``documents`` table in a mix that weighs its sources 5, 2, 1 in turn."""
    return mix_quotas(read_table(spark, folder, "documents"))
