"""Health roll-up jobs: which households and devices are red now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.rules import VOTE_THRESHOLD
from plantwatch.operators import health as H
from plantwatch.plans import inputs as I
from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage

HEALTH = ["id", "level", "total", "red", "flag"]


def device_health(spark: SparkSession, folder: str, threshold: float = VOTE_THRESHOLD) -> DataFrame:
    """Majority vote of latest modem flags at the household, its parent and grandparent."""
    topo = I.topology(spark, folder)
    return H.device_health(I.latest_flags(spark, folder), I.households(topo), threshold).select(*HEALTH)


def household_health(spark: SparkSession, folder: str) -> DataFrame:
    """Level 0: share of red modems in each reporting household."""
    return device_health(spark, folder).filter(F.col("level") == 0)


def parent_health(spark: SparkSession, folder: str) -> DataFrame:
    """Level 1: the vote for the first device above each household."""
    return device_health(spark, folder).filter(F.col("level") == 1)


def grandparent_health(spark: SparkSession, folder: str) -> DataFrame:
    """Level 2: the vote for the second device above each household."""
    return device_health(spark, folder).filter(F.col("level") == 2)


def health_by_children(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up where each reporting child has one vote.

    The three levels read the per-modem latest flags, which are written once
    to the shared folder so the telemetry is parsed a single time.
    """
    topo = I.topology(spark, folder)
    flags = cut_lineage(I.latest_flags(spark, folder), "latest-flags")
    return H.health_by_children(flags, I.households(topo)).select(*HEALTH)


def level_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Level 0 and 1 health rows re-keyed to the device above them."""
    topo = I.topology(spark, folder)
    health = I.device_health(spark, folder, topo)
    return H.level_contributions(health, topo)


def device_status(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per device, pooled over levels."""
    return H.device_status(I.device_health(spark, folder))


def seeded_health(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up started from flags saved by an earlier run, then new telemetry."""
    topo = I.topology(spark, folder)
    prior = read_table(spark, folder, "prior_flags")
    flags = H.seeded_flags(prior, I.readings(spark, folder, distinct=False))
    return H.device_health(flags, I.households(topo)).select(*HEALTH)


def expiring_health(spark: SparkSession, folder: str, idle_seconds: float = 60.0, now=None) -> DataFrame:
    """Roll-up that forgets households silent for longer than ``idle_seconds``."""
    topo = I.topology(spark, folder)
    readings = I.readings(spark, folder, distinct=False, keep=("recv_ts",))
    # Latest flag and last receive time per modem in one aggregation, written once for both uses.
    per_modem = cut_lineage(
        readings.groupBy("hse_id", "equip_addr").agg(
            F.max("seq").alias("seq"), F.max_by("mer_flag", "seq").alias("mer_flag"), F.max("recv_ts").alias("recv_ts")
        ),
        "modem-last",
    )
    flags = H.active_flags(
        per_modem.drop("recv_ts"), per_modem, idle_seconds, now, clock_source=I.messages(spark, folder)
    )
    return H.device_health(flags, I.households(topo)).select(*HEALTH)


def all_level_health(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up to every ancestor of each reporting household."""
    topo = I.topology(spark, folder)
    return H.all_level_health(I.latest_flags(spark, folder), I.households(topo))


def incremental_vote(spark: SparkSession, folder: str) -> DataFrame:
    """The original counter arithmetic per house, negative red counts included."""
    topo = I.topology(spark, folder)
    known = I.households(topo).select(F.col("house_id").alias("hse_id")).distinct()
    readings = I.readings(spark, folder, distinct=False).join(known, "hse_id", "left_semi")
    return H.incremental_vote(readings).select("hse_id", "total", "red", "flag")


def node_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Household health per optical node label."""
    topo = I.topology(spark, folder)
    level0 = I.device_health(spark, folder, topo).filter(F.col("level") == 0)
    return H.node_health_summary(I.households(topo), level0)


def impacted_households(spark: SparkSession, folder: str) -> DataFrame:
    """Households beneath each red upstream device (health written once, read by both branches)."""
    topo = I.topology(spark, folder)
    health = cut_lineage(I.device_health(spark, folder, topo), "health")
    status = H.device_status(health)
    return H.impacted_households(status, I.households(topo), health.filter(F.col("level") == 0))


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings joined to the household devices of their house."""
    topo = I.topology(spark, folder)
    return H.enrich_readings(I.readings(spark, folder), I.households(topo)).select(
        "seq", "hse_id", "equip_addr", "mer_flag", "inhome_wiring_flag", "id", "node_path"
    )


def wiring_flag_households(spark: SparkSession, folder: str) -> DataFrame:
    """Households with in-home wiring faults in their modems' latest readings."""
    topo = I.topology(spark, folder)
    flag = F.max_by("inhome_wiring_flag", "seq").alias("inhome_wiring_flag")
    latest = I.readings(spark, folder, distinct=False).groupBy("hse_id", "equip_addr").agg(flag)
    return H.wiring_flag_households(latest, I.households(topo))
