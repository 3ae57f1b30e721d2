"""Near-duplicate embeddings: every pair of vectors with the same label at or above a cosine, and their groups.

A cover tree holds points in nested levels whose radii halve from one to the next. Two
trees are walked together from the top, and a pair of nodes is dropped when their centres are
further apart than both covering radii and the threshold allow. The top level of the tree is spread
over the cluster: each label's vectors are divided among cells, and only cells that can hold a
pair meet in a task, which builds and walks the lower levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.components import connected_components
from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage

BLOCK_ROWS = 4096
MOST_CELLS = 64
LEAF_POINTS = 32
_SLACK = 1e-6  # for rounding in distances; pairs are checked by their cosine afterwards


class Level(NamedTuple):
    """Nodes of one level: centre (a point), covering radius, and the points and next-level nodes below each."""

    centres: np.ndarray
    radii: np.ndarray
    members: list[np.ndarray]
    children: list[np.ndarray]


def cover_levels(points: np.ndarray) -> list[Level]:
    """Nested levels over unit vectors, with radii 1, 1/2, 1/4, ... until nodes are small."""
    top = np.arange(len(points))
    levels = [Level(top[:1], np.array([_distances(points[:1], points).max()]), [top], [])]
    radius = 1.0
    while radius > 0.05 and max(map(len, levels[-1].members)) > LEAF_POINTS:
        centres, radii, members, children = [], [], [], []
        for inside in levels[-1].members:
            first = len(centres)
            left = inside
            if len(inside) <= LEAF_POINTS:
                away = _distances(points[inside[:1]], points[inside])[0]
                centres.append(inside[0])
                radii.append(away.max())
                members.append(inside)
                left = inside[:0]
            while len(left):
                away = _distances(points[left[:1]], points[left])[0]
                near = away <= radius
                near[0] = True
                centres.append(left[0])
                radii.append(away[near].max())
                members.append(left[near])
                left = left[~near]
            children.append(np.arange(first, len(centres)))
        levels[-1] = levels[-1]._replace(children=children)
        levels.append(Level(np.array(centres), np.array(radii), members, []))
        radius /= 2
    return levels


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * (a @ b.T)))


def close_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all unit vectors a[i], b[j] whose cosine may reach ``cosine``."""
    reach = np.sqrt(2 - 2 * cosine) + _SLACK
    trees = cover_levels(a), cover_levels(b)
    pairs = [(0, np.array([0]))]
    for depth in range(max(map(len, trees)) - 1):
        x, y = (t[min(depth, len(t) - 1)] for t in trees)
        x2, y2 = (t[min(depth + 1, len(t) - 1)] for t in trees)
        below = []
        for u, partners in pairs:
            us = x.children[u] if x.children else np.array([u])
            vs = np.concatenate([y.children[v] for v in partners]) if y.children else partners
            near = _distances(a[x2.centres[us]], b[y2.centres[vs]]) <= x2.radii[us][:, None] + y2.radii[vs] + reach
            below += [(u2, vs[row]) for u2, row in zip(us.tolist(), near, strict=True) if row.any()]
        pairs = below
    x, y = trees[0][-1], trees[1][-1]
    found = []
    for u, partners in pairs:
        i, j = x.members[u], np.concatenate([y.members[v] for v in partners])
        p, q = np.nonzero(a[i] @ b[j].T >= cosine - _SLACK)
        found.append((i[p], j[q]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int), np.empty(0, int))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, dtype=np.float64) for v in (column.to_pylist() if isinstance(column, pa.Array) else column)])


def _usable():
    """Vectors that can be compared: no null or non-finite component, and not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)


def _cells(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to the nearest of its label's pivots.

    Returns the vectors with (cell, part, away), and the pivots' table of cells that can hold a pair. A label has a pivot for each
    ``BLOCK_ROWS`` vectors, ``MOST_CELLS`` at most; a larger cell is cut into parts, so no task gets more than two blocks.
    """
    spark = points.sparkSession
    order = Window.partitionBy("label", "dims").orderBy("place")
    sizes = points.groupBy("label", "dims").agg(F.least(F.lit(MOST_CELLS), F.ceil(F.count("*") / BLOCK_ROWS)).cast("int").alias("cells"))
    chosen = (
        points.withColumn("place", F.xxhash64("id"))
        .withColumn("cell", F.row_number().over(order))
        .where(F.col("cell") <= MOST_CELLS)
        .join(sizes, ["label", "dims"])
        .where("cell <= cells")
    )
    pivots: dict[tuple, list] = {}
    for r in chosen.select("label", "dims", "cell", "embedding").orderBy("label", "dims", "cell").toLocalIterator():
        pivots.setdefault((r.label, r.dims), []).append(r.embedding)
    shared = spark.sparkContext.broadcast({k: _unit(np.array(v, dtype=np.float64)) for k, v in pivots.items()})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(["label", "dims"]):
                away = _distances(_unit(_matrix(rows["embedding"])), shared.value[key])
                yield rows.assign(cell=away.argmin(axis=1).astype("int32"), away=away.min(axis=1))

    assigned = cut_lineage(points.mapInPandas(assign, points.schema.simpleString()[7:-1] + ", cell int, away double"), "cells")
    return assigned, shared


def _links(points: DataFrame, cosine: float) -> DataFrame:
    """(id, linked, others): what each meeting of two blocks found for a vector that has links there.

    Vectors are linked if they have the same label and length and a cosine of at least ``cosine``. ``others`` is the number of vectors linked directly,
    copies included, and ``linked`` the first of the vectors that links within the meeting lead to. So a group adds a row for each vector, not for each pair.
    """
    spark = points.sparkSession
    points, pivots = _cells(points)
    reach = float(np.sqrt(2 - 2 * cosine)) + 2 * _SLACK
    cells: dict[tuple, list] = {}
    for r in points.groupBy("label", "dims", "cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect():
        cells.setdefault((r.label, r.dims), []).append((r.cell, r.radius, -(-r.n // BLOCK_ROWS)))
    meets = []
    for (label, dims), own in cells.items():
        centres = pivots.value[label, dims]
        for c, rc, parts in own:
            near = [(d, n) for d, rd, n in own if _distances(centres[[c]], centres[[d]])[0, 0] <= rc + rd + reach]
            meets.append((label, dims, c, parts, near))
    plan = spark.createDataFrame(meets, "label int, dims int, cell int, parts int, near array<struct<cell: int, parts: int>>")
    # Each vector goes to every meeting of its own block with another one; of two blocks the lower is the left side.
    own = F.struct("cell", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))
    sent = (
        points.join(F.broadcast(plan), ["label", "dims", "cell"])
        .withColumn("own", own)
        .withColumn("near", F.explode("near"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("near.parts") - 1)))
        .withColumn("other", F.struct(F.col("near.cell").alias("cell"), "part"))
        .select("label", "dims", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") <= F.col("other")).alias("left"), (F.col("own") == F.col("other")).alias("same"), "id", "copies", "embedding")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        here = np.flatnonzero(rows["left"])
        there = here if rows["same"].iloc[0] else np.flatnonzero(~rows["left"])
        out = pd.DataFrame({"id": [], "linked": [], "others": []}, dtype="int64")
        if len(here) and len(there):
            vectors, ids, copies = _matrix(rows["embedding"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
            unit = _unit(vectors)
            i, j = close_pairs(unit[here], unit[there], cosine)
            i, j = here[i], there[j]
            lengths = np.linalg.norm(vectors, axis=1)
            keep = (np.einsum("ij,ij->i", vectors[i], vectors[j]) / (lengths[i] * lengths[j]) >= cosine) & (i != j)
            i, j = i[keep], j[keep]
            if here is not there:  # a block compared with itself finds each pair both ways
                i, j = np.concatenate((i, j)), np.concatenate((j, i))
            others = np.zeros(len(rows), dtype=np.int64)
            np.add.at(others, i, copies[j])
            found = others > 0
            out = pd.DataFrame({"id": ids[found], "linked": ids[_first_linked(len(rows), i, j)][found], "others": others[found]})
        return out

    return sent.groupBy("label", "dims", "low", "high").applyInPandas(compare, "id long, linked long, others long")


def _first_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the first one that links lead to; every link is given both ways."""
    first = np.arange(n)
    while True:
        lower = first.copy()
        np.minimum.at(lower, i, first[j])
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """How many near-duplicates each vector has, and its group.

    ``vectors`` has (vec_id, embedding array<float>, label int). Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``cosine``. Returns one row for each input row: vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that
    links lead to, itself included) and kept (whether it is that one). Equal vectors are compared once for all their copies. Vectors without a label, null or
    zero ones and those with a null or non-finite component have no links. Other columns are ignored.
    """
    rows = cut_lineage(vectors.select("vec_id", "embedding", "label", _usable().alias("usable")), "vectors")
    usable = rows.where("usable").drop("usable")
    same = ["label", "embedding"]
    classes = cut_lineage(usable.where("vec_id is not null").groupBy(same).agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies")), "classes")
    links = cut_lineage(_links(classes.select("id", "copies", "label", "embedding", F.size("embedding").alias("dims")), cosine), "links")
    linked = links.groupBy("id").agg(F.sum("others").alias("others"))
    classes = classes.join(linked, "id", "left").join(connected_components(links.select("id", "linked")), "id", "left")
    classes = classes.select(*same, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component_id", "id").alias("group"))
    known = usable.join(classes, same).select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.col("group").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates in the whole ``embeddings`` table of ``folder``."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
