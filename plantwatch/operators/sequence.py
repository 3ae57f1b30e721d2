"""Ordered computations per key that stay balanced when one key is huge.

A window ``PARTITION BY key ORDER BY seq`` sends every row of a key to one
task; a household that sends a third of all messages would then be one task.
These helpers range-partition on ``(key, seq)`` instead, so a hot key is cut
into seq ranges spread over many tasks.  Each task computes its local running
values; a small table of per-(partition, key) totals carries what earlier
partitions contributed, and is joined back.  Only that summary table (at most
one row per partition and key) is ever grouped by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.storage import cut_lineage

_PART = "_part"


def ranged(df: DataFrame, keys: list[str], order: str, partitions: int | None = None) -> DataFrame:
    """Range-partition on (keys, order) and tag each row with its partition number.

    The tagged rows are written once to the shared checkpoint folder: range
    bounds come from a sample of the input, and the partition numbers must be
    the same for every later reader (and for a task retried after an executor
    is lost).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], F.col(order)).withColumn(
        _PART, F.spark_partition_id()
    )
    return cut_lineage(tagged)


def _tagged(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    # A table from ``ranged`` is used as it is, so that one partitioning serves several steps.
    return df if _PART in df.columns else ranged(df, keys, order)


def with_previous(df: DataFrame, keys: list[str], order: str, value: str, alias: str) -> DataFrame:
    """Add ``alias``: the ``value`` of the previous row of the same key by ``order`` (NULL for the first).

    A table that :func:`ranged` made by some of ``keys`` and the same ``order`` keeps its partition numbers.
    """
    t = _tagged(df, keys, order)
    local = Window.partitionBy(_PART, *keys).orderBy(order)
    t = t.withColumn("_local_prev", F.lag(value).over(local)).withColumn("_local_rank", F.row_number().over(local))
    last = t.groupBy(_PART, *keys).agg(F.max(F.struct(order, value)).alias("_last"))
    carry = last.withColumn(
        "_carry", F.lag(F.col(f"_last.{value}")).over(Window.partitionBy(*keys).orderBy(_PART))
    ).select(F.col(_PART).alias("_c_part"), *[F.col(k).alias(f"_c_{k}") for k in keys], "_carry")
    cond = F.col(f"{_PART}") == F.col("_c_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    joined = t.join(carry, cond, "left")
    prev = F.when(F.col("_local_rank") == 1, F.col("_carry")).otherwise(F.col("_local_prev"))
    added = [c for c in (_PART,) if c not in df.columns]
    return joined.withColumn(alias, prev).drop(
        *added, "_local_prev", "_local_rank", "_c_part", "_carry", *[f"_c_{k}" for k in keys]
    )


def running_sums(df: DataFrame, keys: list[str], order: str, sums: dict[str, Column], only: DataFrame | None = None) -> DataFrame:
    """Add running totals per key in ``order`` (rows up to and including the current one).

    A table that :func:`ranged` made keeps its partition numbers. With ``only``, a table of ``keys``, rows of other keys are dropped. Just the
    table of totals is joined with it, so no task gets all rows of a hot key.
    """
    t = _tagged(df, keys, order)
    for name, expr in sums.items():
        t = t.withColumn(f"_v_{name}", expr)
    local = Window.partitionBy(_PART, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in sums:
        t = t.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local))
    totals = t.groupBy(_PART, *keys).agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    if only is not None:
        # Spark would move a semi-join below the grouping, to all rows.
        totals = totals.join(only.select(*keys).distinct(), keys)
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(_PART).alias("_o_part"),
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    cond = F.col(_PART) == F.col("_o_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    joined = t.join(offsets, cond, "inner")
    for name in sums:
        joined = joined.withColumn(name, F.col(f"_l_{name}") + F.col(f"_o_{name}"))
    drop = [*([] if _PART in df.columns else [_PART]), "_o_part", *[f"_o_{k}" for k in keys]]
    for name in sums:
        drop += [f"_v_{name}", f"_l_{name}", f"_o_{name}"]
    return joined.drop(*drop)
