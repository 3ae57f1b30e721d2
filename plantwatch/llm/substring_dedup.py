"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of each text and ends a chunk wherever it is small, so
the same passage is cut at the same places in every text, whatever was inserted before it.
Chunks are matched by digest, and each match grows to the true ends of the text that both places share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.text_arrays import span_hashes, text_slices
from plantwatch.sources.tables import read_table
from plantwatch.storage import Scratch

CHUNK_BYTES = 32  # on average
SHORTEST_CHUNK = 12
SHORTEST_PASSAGE = 200  # about 50 short words
REACH = 8 * CHUNK_BYTES  # shared text without a shared chunk is rarely longer
_WINDOW = 16
_LONGEST_WORD = 40
_SPACES = b" \t\n\r\v\f"
_GEAR = np.random.default_rng(16).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_starts(data: np.ndarray, bounds: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Where chunks begin. Every text begins one; none begins inside a character or in a text's first few bytes."""
    rolled, width = _GEAR[data], 1
    while width < _WINDOW:  # sums over 1, 2, 4, 8 and 16 bytes, the older ones shifted further
        older = rolled[:-width] << np.uint32(width)
        rolled = rolled.copy()
        rolled[width:] += older
        width *= 2
    cuts = np.flatnonzero(rolled < np.uint32(2**32 // chunk_bytes)) + 1
    cuts = cuts[cuts < len(data)]
    # A cut right after another one is dropped. That depends on nearby bytes only, so the same passage is still cut at the same places.
    cuts = cuts[np.diff(cuts, prepend=-SHORTEST_CHUNK) >= SHORTEST_CHUNK]
    text = np.searchsorted(bounds, cuts, side="right") - 1
    cuts = cuts[((data[cuts] & 0xC0) != 0x80) & (cuts - bounds[text] >= _WINDOW)]
    return np.union1d(cuts, bounds[:-1][np.diff(bounds) > 0])


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``version``, a hash of the text: rows that repeat a doc_id with another text are told apart by it."""
    return docs.withColumn("version", F.hash("text"))


def _chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, version, place, begin, size, digest) of every chunk, counted by ``place``; positions are in bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column(2)):
                if not len(data):
                    continue
                starts = chunk_starts(data, bounds)
                text = np.searchsorted(bounds, starts, side="right") - 1
                columns = {name: batch.column(k).slice(row, end - row).take(pa.array(text)) for k, name in enumerate(("doc_id", "version"))}
                columns["place"] = pa.array(np.arange(len(text)) - np.searchsorted(text, text), pa.int32())
                columns["begin"] = pa.array(starts - bounds[text], pa.int32())
                columns["size"] = pa.array(np.diff(starts, append=len(data)), pa.int32())
                columns["digest"] = pa.array(span_hashes(data, starts).view(np.int64))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "version", "text").mapInArrow(cut, "doc_id long, version int, place int, begin int, size int, digest long")


def _matches(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, version, begin, end, first_doc, first_version, first_begin, first_end): runs of chunks that stand in the same order at an earlier place."""
    chunks = _chunks(docs)
    several = chunks.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    shared = scratch.store(chunks.join(several, "digest"), "shared")
    first = shared.groupBy("digest").agg(F.min(F.struct("doc_id", "version", "begin")).alias("first"))
    again = shared.join(first, "digest").where(F.struct("doc_id", "version", "begin") != F.col("first"))
    fields = F.struct("place", "begin", "size", F.col("first.doc_id").alias("first_doc"), F.col("first.version").alias("first_version"), F.col("first.begin").alias("first_begin"))
    texts = again.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(fields)).alias("chunks"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            c = {f.name: lists.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k, f in enumerate(lists.type.value_type)}
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            # A chunk goes on with the run if it comes next in both places.
            same = [row, c["first_doc"], c["first_version"], c["begin"] - c["first_begin"], c["place"] - np.arange(len(row))]
            opens = np.flatnonzero(np.logical_or.reduce([np.diff(x, prepend=x[:1] - 1) != 0 for x in same]))
            closes = np.append(opens[1:], len(row)) - 1
            lengths = c["begin"][closes] + c["size"][closes] - c["begin"][opens]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0).take(pa.array(row[opens])),
                    "version": batch.column(1).take(pa.array(row[opens])),
                    "begin": pa.array(c["begin"][opens], pa.int32()),
                    "end": pa.array(c["begin"][opens] + lengths, pa.int32()),
                    "first_doc": pa.array(c["first_doc"][opens]),
                    "first_version": pa.array(c["first_version"][opens], pa.int32()),
                    "first_begin": pa.array(c["first_begin"][opens], pa.int32()),
                    "first_end": pa.array(c["first_begin"][opens] + lengths, pa.int32()),
                }
            )

    schema = "doc_id long, version int, begin int, end int, first_doc long, first_version int, first_begin int, first_end int"
    return texts.mapInArrow(join, schema)


def _surroundings(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """(first_doc, first_version, at, before, after): the text on both sides of each end of a match, at its earlier place."""
    ends = matches.select("first_doc", "first_version", F.explode(F.array("first_begin", "first_end")).alias("at")).distinct()
    wanted = ends.groupBy(F.col("first_doc").alias("doc_id"), F.col("first_version").alias("version")).agg(F.collect_list("at").alias("places"))
    # Repeated rows have the same text, so one of them is enough.
    texts = docs.select("doc_id", "version", F.col("text").cast("binary").alias("raw")).join(wanted, ["doc_id", "version"])
    around = texts.select(F.col("doc_id").alias("first_doc"), F.col("version").alias("first_version"), "raw", F.explode("places").alias("at"))
    before = F.expr(f"substring(raw, greatest(at - {REACH}, 0) + 1, least(at, {REACH}))").alias("before")
    return around.select("first_doc", "first_version", "at", before, F.expr(f"substring(raw, at + 1, {REACH})").alias("after"))


def _shared_start(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common at their start, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _whole_words(raw: bytes, begin: int, end: int) -> tuple[int, int]:
    """Shrink a span that begins or ends inside a word or character, so that no word is cut in two."""
    if begin and raw[begin - 1] not in _SPACES:
        space = re.search(rb"\s", raw[begin : begin + _LONGEST_WORD])
        begin += space.end() if space else 0
    if end < len(raw) and raw[end] not in _SPACES:
        last = re.search(rb"\s\S*\Z", raw[max(begin, end - _LONGEST_WORD) : end])
        end -= len(last.group()) - 1 if last else 0
    while begin < end and raw[begin] & 0xC0 == 0x80:
        begin += 1
    while begin < end < len(raw) and raw[end] & 0xC0 == 0x80:
        end -= 1
    return begin, end


def _grown(raw: bytes, matches: list[dict]) -> list[dict]:
    """Passages of a text: matches that reach to the true ends of the shared text, if they are long enough; overlapping ones are joined."""
    found = []
    for m in matches:
        begin = m["begin"] - _shared_start(raw[max(0, m["begin"] - REACH) : m["begin"]][::-1], m["before"][::-1])
        end = m["end"] + _shared_start(raw[m["end"] : m["end"] + REACH], m["after"])
        if end - begin >= SHORTEST_PASSAGE:
            begin, end = _whole_words(raw, begin, end)
            found.append((begin, end, m["first_doc"]))
    passages: list[dict] = []
    for begin, end, first_doc in sorted(found):
        if passages and begin <= passages[-1]["end"]:
            passages[-1]["end"] = max(end, passages[-1]["end"])
        else:
            passages.append({"begin": begin, "end": end, "first_doc": first_doc})
    return passages


_PASSAGES = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("first_doc", pa.int64())]))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage cut out of all places but the first that has it.

    A passage is a stretch of at least ``SHORTEST_PASSAGE`` bytes that stands, byte by byte, at an earlier place: in a document with a smaller doc_id, or further up in the
    same one. Words that are shared in part stay. Keeps every row and column and adds removed_bytes and passages array<struct<begin, end, first_doc>>:
    byte positions in the text, and a document that has the passage earlier; empty where nothing was cut. Columns of ``docs`` with these two names are replaced.

    A text that is only repeats becomes empty. Rows without doc_id or text stay as they are, and so does the first text of rows that share a doc_id; whole repeated rows
    count as one. Where shared text holds no shared chunk for more than ``REACH`` bytes, the rest of it stays.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = _keyed(docs.select("doc_id", "text").where("doc_id is not null and text is not null"))
    matches = scratch.store(_matches(texts, scratch), "matches")
    around = scratch.store(_surroundings(texts, matches).dropDuplicates(["first_doc", "first_version", "at"]), "around")
    place = ["first_doc", "first_version"]
    met = matches.join(around.select(*place, F.col("at").alias("first_begin"), "before"), [*place, "first_begin"])
    met = met.join(around.select(*place, F.col("at").alias("first_end"), "after"), [*place, "first_end"])
    found = met.groupBy("doc_id", "version").agg(F.collect_list(F.struct("begin", "end", "first_doc", "before", "after")).alias("matches"))
    found = Scratch(docs.sparkSession, "passages-found").store(found, "found")
    scratch.clear()

    # The rows travel as one column, so their names can't clash with those used here.
    names = [c for c in docs.columns if c not in ("removed_bytes", "passages")]
    rows = docs.select(F.struct(*names).alias("row"), F.col("doc_id").alias("key"), F.hash("text").alias("key_version"))
    rows = rows.join(found, (F.col("key") == F.col("doc_id")) & (F.col("key_version") == F.col("version")), "left").select("row", "matches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.column(0).flatten(), strict=True))
            texts, removed, passages = columns["text"].to_pylist(), np.zeros(len(batch), dtype=np.int64), [[]] * len(batch)
            for row, matches in enumerate(batch.column(1)):
                if not matches.is_valid or texts[row] is None:
                    continue
                raw, kept, at = texts[row].encode(), [], 0
                passages[row] = _grown(raw, matches.as_py())
                for p in passages[row]:
                    kept.append(raw[at : p["begin"]])
                    at = p["end"]
                    removed[row] += p["end"] - p["begin"]
                texts[row] = b"".join([*kept, raw[at:]]).decode("utf-8", "replace")
            columns |= {"text": pa.array(texts, pa.string()), "removed_bytes": pa.array(removed), "passages": pa.array(passages, _PASSAGES)}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names)
    return rows.mapInArrow(cut, f"{schema}, removed_bytes long, passages array<struct<begin: int, end: int, first_doc: long>>")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table with repeated passages cut out."""
    return without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
