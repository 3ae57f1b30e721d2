"""Joins whose small side is broadcast only after its size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Narrow rows (an id and a few numbers) up to this many are broadcast, about 30 MB at most.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` narrow rows; a longer table is joined by a shuffle.

    ``df`` is counted, so it should be a stored table.
    """
    return F.broadcast(df) if df.count() <= rows else df
