"""Groups of documents whose word-shingle sets are nearly equal, found exactly.

The hashed shingle universe is cut into segments, more than the number of
shingles in which two similar documents can differ. So two similar documents
agree on at least one whole segment, and only documents that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.components import connected_components
from plantwatch.llm.joins import small_side
from plantwatch.llm.text_arrays import mix64, shingle_sets, text_slices, words_of
from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage


#: Groups of documents to compare are cut into blocks of about this many.
BLOCK_DOCUMENTS = 2048


class Plan(NamedTuple):
    """How documents of one size band are indexed."""

    number: int
    largest: int  # set size at the band's upper end
    segments: int
    deletions: bool  # also index each segment with any one shingle left out


def differences(size: int, percent: int) -> int:
    """The most shingles in which a set of ``size`` and a larger one can differ at this similarity."""
    return size * (100 - percent) // percent


def _plan(number: int, smallest: int, largest: int, percent: int) -> Plan:
    """The cheaper allocation that still finds every pair.

    Whole segments cost one key each, but enough of them must hold shingles: their expected number, less
    seven standard deviations, has to exceed the possible differences (a shortfall is then rarer than a
    clash of 64-bit hashes). Small sets can't promise that. They get half as many, larger segments and
    also index every one-deletion neighbour, which covers two differences for each segment.
    """
    for segments in range(differences(largest, percent) + 1, largest // 2):
        enough = True
        for size in (smallest, largest):
            load = size / segments
            empty = np.exp(-load)
            spread = np.sqrt(segments * empty * (1 - (1 + load) * empty))
            enough &= segments * (1 - empty) - 7 * spread >= differences(size, percent) + 1
        if enough:
            return Plan(number, largest, segments, False)
    return Plan(number, largest, differences(largest, percent) // 2 + 1, True)


@lru_cache(maxsize=100_000)
def plans_for(size: int, percent: int) -> tuple[Plan, ...]:
    """The plans a set of ``size`` is indexed under: its own band's, and the next lower if a partner can lie there."""
    growth = max(1.6, 100 / percent)
    smallest, number, before = 1, 0, None
    while True:
        after = max(smallest + 1, int(np.ceil(smallest * growth)))
        if size < after:
            own = _plan(number, smallest, after - 1, percent)
            if before and -(-percent * size // 100) < smallest:
                return own, _plan(number - 1, before, smallest - 1, percent)
            return (own,)
        smallest, before, number = after, smallest, number + 1


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one document, from its sorted distinct shingle hashes."""
    keys = []
    for plan in plans_for(len(shingles), percent):
        # The top 32 bits choose the segment, so a segment is a run of the sorted hashes.
        segment = ((shingles >> np.uint64(32)) * np.uint64(plan.segments)) >> np.uint64(32)
        begins = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        inside = mix64(shingles ^ np.uint64(0x5851F42D4C957F2D))
        sums = np.add.reduceat(inside, begins)
        if plan.deletions:
            every = np.zeros(plan.segments, dtype=np.uint64)
            every[segment[begins].astype(np.int64)] = sums
            where = np.concatenate((np.arange(plan.segments, dtype=np.uint64), segment))
            what = np.concatenate((every, every[segment.astype(np.int64)] - inside))
        else:
            # As many filled segments as this document can differ in, and one more: the first ones in a fixed order.
            n = differences(min(len(shingles), plan.largest), percent) + 1
            where, what = segment[begins][:n], sums[:n]
        keys.append(mix64(what + mix64(where + np.uint64(plan.number << 32) + np.uint64(1))))
    return np.unique(np.concatenate(keys))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """(ids, shingle sets) for each slice of a batch of (doc_id, text)."""
    for begin, end, data, bounds in text_slices(batch.column(1)):
        yield batch.column(0).slice(begin, end - begin), list(shingle_sets(words_of(data, bounds, True), words))


def _profiled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, check, keys) for every row; ``digest`` and ``check`` together stand for the whole shingle set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _sets(batch, words):
                digests = np.array([(mix64(s).sum(dtype=np.uint64), mix64(~s).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).view(np.int64)
                keys = [segment_keys(s, percent) if len(s) else s for s in sets]
                columns = [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), _lists(keys)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "check", "keys"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, digest long, check long, keys array<long>")


def _shingled(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles): the whole set of every document."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _sets(batch, words):
                yield pa.RecordBatch.from_arrays([ids, _lists(sets)], ["doc_id", "shingles"])

    return docs.mapInArrow(shingle, "doc_id long, shingles array<long>")


def linked_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect the same groups as all similar pairs do.

    Equal sets are taken as one. All others are compared with the first, which is often enough; then each set
    outside the largest group so far is compared with all sets, through an index from shingles to sets.
    """
    seen: dict[bytes, int] = {}
    same = [seen.setdefault(s.tobytes(), i) for i, s in enumerate(sets)]
    links = [(j, i) for i, j in enumerate(same) if i != j]
    some = list(seen.values())
    if len(some) == 1:
        return links
    sizes = np.array([len(sets[i]) for i in some])
    owner = np.repeat(np.arange(len(some)), sizes)
    _, shingle = np.unique(np.concatenate([sets[i] for i in some]), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    owners, begins = owner[order], np.concatenate(([0], np.cumsum(np.bincount(shingle))))
    own = np.split(shingle, np.cumsum(sizes)[:-1])
    group = np.arange(len(some))

    def compare(i: int) -> None:
        lengths = begins[own[i] + 1] - begins[own[i]]
        at = np.arange(lengths.sum()) + np.repeat(begins[own[i]] - (np.cumsum(lengths) - lengths), lengths)
        common = np.bincount(owners[at], minlength=len(some))
        for j in np.flatnonzero((common * 100 >= percent * (sizes + sizes[i] - common)) & (group != group[i])).tolist():
            if group[j] != group[i]:
                links.append((some[i], some[j]))
                group[group == group[j]] = group[i]

    compare(0)
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero(group != largest).tolist():
        compare(i)
    return links


def _linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among documents with the same leader. Large groups are compared block by block, each pair of blocks in a task of its own."""
    parts = F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int")
    blocks = members.groupBy("leader").agg(parts.alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    # The leader goes to every pair of blocks: most documents of a group are linked through it.
    every = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.transform(F.sequence(i, F.col("parts") - 1), lambda j: F.struct(i.alias("low"), j.alias("high")))))
    mine = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))
    sent = members.join(blocks, "leader").select("leader", "doc_id", F.explode(F.when(F.col("leader") == F.col("doc_id"), every).otherwise(mine)).alias("meeting"))

    def compare(rows: pa.Table) -> pa.Table:
        ids, lists = rows.column("doc_id").to_numpy(), rows.column("shingles").combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        first = np.argsort(ids, kind="stable")
        links = linked_within([values[offsets[i] : offsets[i + 1]] for i in first.tolist()], percent)
        pairs = ids[first][np.array(links, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return sent.join(sets, "doc_id").groupBy("leader", "meeting").applyInArrow(compare, "a long, b long")


def _members(profiles: DataFrame) -> DataFrame:
    """(leader, doc_id): documents that share a key, under the smallest doc_id that has it.

    Minima are combined before the shuffle and joined back, so a key of very many documents never has to fit in one task.
    """
    index = profiles.select("doc_id", F.explode("keys").alias("key"))
    leaders = index.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    leaders = cut_lineage(leaders.select("key", "leader"), "shared-keys")
    return cut_lineage(index.join(small_side(leaders), "key").select("leader", "doc_id").distinct(), "members")


def jaccard_groups(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Every document with its group of similar ones: doc_id, n_shingles, component_id.

    Documents are similar if their sets of ``words``-word shingles (A-Z folded, words split at ASCII white space) share
    at least ``percent`` of their union; a shorter text is one shingle. Groups are joined through similar
    documents, and component_id is the smallest doc_id of the group. A document without a similar one is its own group.

    1. Equal sets are found by digest and go on as one document, the one with the smallest doc_id.
    2. Each document has a key for each of its segments; keys that only one document has are dropped. The smallest
       id with a key leads the documents that share it.
    3. All documents with the same leader are compared by their whole sets. Any two similar documents share a key and so a leader.
    4. The links found, no more than needed to connect each group, are joined into components.

    Texts that are null, empty or blank have 0 shingles and no similar ones. Rows without a doc_id keep a null component_id, and
    rows that repeat a doc_id are compared once. Other columns are ignored. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    profiles = cut_lineage(_profiled(docs, words, percent), "profiles")
    same = ["digest", "check"]
    usable = profiles.where("doc_id is not null and n_shingles > 0")
    copied = usable.groupBy(same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copied = cut_lineage(copied.drop("copies"), "equal-sets")
    members = _members(usable.join(small_side(copied), same, "left").where("first is null or doc_id = first"))
    involved = cut_lineage(members.select("doc_id").distinct(), "compared")
    sets = _shingled(docs.join(small_side(involved), "doc_id", "left_semi"), words).dropDuplicates(["doc_id"])
    groups = cut_lineage(connected_components(_linked(members, sets, percent)), "groups")
    copied = cut_lineage(copied.join(groups, F.col("first") == F.col("id"), "left").select(*same, F.coalesce("component_id", "first").alias("copy_group")), "copy-groups")
    found = profiles.drop("keys").join(small_side(copied), same, "left").join(small_side(groups.withColumnRenamed("id", "doc_id")), "doc_id", "left")
    group = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.coalesce("copy_group", "component_id"))
    return found.select("doc_id", "n_shingles", F.coalesce(group, "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of each group of similar documents the one with the smallest doc_id stays.

    All columns are kept as they are; documents without words and rows without doc_id stay.
    """
    extra = cut_lineage(jaccard_groups(docs, words, percent).where("doc_id != component_id").select("doc_id"), "near-duplicates")
    return docs.join(small_side(extra), "doc_id", "left_anti").select(docs.columns)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles, over the whole ``documents`` table."""
    return jaccard_groups(read_table(spark, folder, "documents"))
