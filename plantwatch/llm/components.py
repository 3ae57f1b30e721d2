"""Connected components of a graph given as a table of links, with joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.storage import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of ids, in any order and with repeats. Returns (id, component_id), where
    component_id is the smallest id that links lead to. Links are rewritten until every node points at
    the smallest node of its component: first each node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. The number of passes grows with the logarithm of a chain's
    length. Minima are combined before each shuffle, so a node with very many links costs no more
    than its links. Links with a null end and from a node to itself are ignored; no links, no rows.
    """
    a, b = links.columns
    scratch = Scratch(links.sparkSession, "components")
    now = scratch.store(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while (state := _state(now)) != before:
        before = state
        now = scratch.replace(_to_smaller(_to_larger(now)), "links")
    nodes = now.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return nodes.union(now.select("low", "low").distinct())


def _state(links: DataFrame) -> tuple:
    # Order-free fingerprint of the link table: one row, whatever its size.
    h = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 24))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
    passed = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return passed.distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    passed = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return passed.union(least).distinct()
