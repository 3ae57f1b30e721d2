"""Keyed tables: deltas, compaction, replays and pruning."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from plantwatch.sinks.keyed import KeyedTable, merge_columns

SCHEMA = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("v", T.StringType())]
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_greatest_order_wins_across_deltas(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = KeyedTable(spark, path, SCHEMA, ["k"], order="seq", compact_every=10)
    table.write_changes(frame(spark, [("a", 5, "x"), ("b", 1, "y")]), 1)
    # A later batch carrying an older reading of "a" does not replace the newer one.
    table.write_changes(frame(spark, [("a", 3, "old"), ("c", 2, "z")]), 2)
    table.write_changes(frame(spark, [("b", 9, "new"), (None, 4, "null key")]), 3)
    assert table.versions() == [1] and table.deltas() == [2, 3]
    want = [("a", 5, "x"), ("b", 9, "new"), ("c", 2, "z"), (None, 4, "null key")]
    assert rows(table.read()) == sorted(want, key=repr)
    assert {r.k: r.v for r in table.read(before=3).collect()} == {"a": "x", "b": "y", "c": "z"}


def test_newest_version_wins_without_order(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = KeyedTable(spark, path, SCHEMA, ["k"], compact_every=3)
    for version, value in [(1, "one"), (2, "two"), (3, "three"), (4, "four")]:
        table.write_changes(frame(spark, [("a", 0, value)]), version)
    assert table.versions() == [1, 3] and table.deltas() == [2, 4]
    assert [r.v for r in table.read().collect()] == ["four"]
    assert [r.v for r in table.read(before=4).collect()] == ["three"]


def test_replayed_version_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = KeyedTable(spark, path, SCHEMA, ["k"], order="seq", compact_every=2)
    table.write_changes(frame(spark, [("a", 1, "x")]), 1)
    table.write_changes(frame(spark, [("b", 2, "y")]), 2)
    once = rows(table.read())
    table.write_changes(frame(spark, [("b", 2, "y")]), 2)
    assert rows(table.read()) == once


def test_pruning_keeps_other_writers_files(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    other = KeyedTable(spark, path, SCHEMA, ["k"], order="seq")
    other.write(frame(spark, [("a", 1, "x")]), 0)
    table = KeyedTable(spark, path, SCHEMA, ["k"], keep_versions=2, order="seq", compact_every=1)
    for version in range(1, 6):
        table.write_changes(frame(spark, [("a", version + 1, str(version))]), version)
    assert table.versions() == [0, 4, 5]
    assert os.path.isdir(f"{path}/v={0:012d}")
    assert [r.v for r in table.read().collect()] == ["5"]


def test_merge_columns_sets_only_named_columns(spark):
    current = frame(spark, [("a", 1, "keep"), ("b", 2, "keep")])
    updates = spark.createDataFrame([("a", 10), ("z", 30)], "k string, seq long")
    merged = {r.k: (r.seq, r.v) for r in merge_columns(current, updates, "k", ["seq"]).collect()}
    assert merged == {"a": (10, "keep"), "b": (2, "keep"), "z": (30, None)}
