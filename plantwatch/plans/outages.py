"""Outage jobs: devices to send a crew to, and tap cascades to rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import outages as O
from plantwatch.plans import inputs as I


def tap_outage_candidates(spark: SparkSession, folder: str, **limits) -> DataFrame:
    """Devices whose share of red modems jumped from one day to the next; ``limits`` are those of the operator."""
    topo = I.topology(spark, folder)
    readings = I.readings(spark, folder, distinct=False, keep=("recv_ts",))
    return O.outage_candidates(readings, I.households(topo), topo, I.messages(spark, folder), **limits)


def tap_cascade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Taps chained beneath each tap, with the households they serve."""
    return O.tap_cascades(I.topology(spark, folder))
