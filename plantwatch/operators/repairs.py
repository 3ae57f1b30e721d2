"""Where to send crews, and what a re-survey of the plant changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.topology import ancestry


def fault_origins(level0: DataFrame, all_levels: DataFrame, households: DataFrame) -> DataFrame:
    """The device where each red household's fault begins: (household, house_id, origin).

    That is the last device of the unbroken red run upwards from the household, or the household device itself if its parent isn't red. Nothing
    is walked: the nearest device above that isn't red ends the run, wherever it is.
    """
    red = households.join(level0.where("flag = 1").select("id"), "id", "left_semi").select("id", "house_id", "node_path")
    above = ancestry(red).withColumnRenamed("id", "household")
    healthy = above.join(all_levels.where("flag = 1").select(F.col("id").alias("ancestor")), "ancestor", "left_anti")
    ends = healthy.groupBy("household").agg(F.min("hop").alias("hop"))
    last = F.coalesce(F.col("hop") - 1, F.size("node_path"), F.lit(0))
    # Without a red parent, or without a path, the run ends at the household device.
    origin = F.coalesce(F.when(last > 0, F.get("node_path", last - 1)), F.col("id"))
    return red.join(ends, red["id"] == ends["household"], "left").select(red["id"].alias("household"), "house_id", origin.alias("origin"))


def fault_tickets(origins: DataFrame, devices: DataFrame, latest: DataFrame) -> DataFrame:
    """One ticket for each device where faults begin: (id, device_type, latitude, longitude, node_number, red_households, wiring_households).

    wiring_households counts the red households in which a modem's latest reading has an in-home wiring fault.
    """
    faulty = latest.where("inhome_wiring_flag = 1").select(F.col("hse_id").alias("house_id"), F.lit(1).alias("wiring")).distinct()
    counts = origins.join(faulty, "house_id", "left").groupBy(F.col("origin").alias("id")).agg(
        F.count("*").alias("red_households"), F.count("wiring").alias("wiring_households")
    )
    places = devices.select("id", "device_type", "latitude", "longitude", "node_number")
    return counts.join(places, "id", "left").select(*places.columns, "red_households", "wiring_households")


def resurvey_report(before: DataFrame, after: DataFrame, topo: DataFrame) -> DataFrame:
    """Devices that a later survey describes differently: (id, device_type, changed, parent_before, parent_after, households).

    ``before`` and ``after`` are clean devices of the two surveys, ``topo`` has the paths of the later one. ``changed`` names the columns that differ, in
    ascending order; null is a value of its own. ``households`` counts the household devices that are the device or hang below it.
    """
    columns = sorted(c for c in after.columns if c not in ("id", "row_no"))
    old, new = before.alias("old"), after.alias("new")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    both = old.join(new, F.col("old.id").eqNullSafe(F.col("new.id"))).select(
        F.col("new.id").alias("id"),
        F.col("new.device_type").alias("device_type"),
        F.array_compact(F.array(*differs)).alias("changed"),
        F.col("old.upstream_device_id").alias("parent_before"),
        F.col("new.upstream_device_id").alias("parent_after"),
    )
    changed = both.where(F.size("changed") > 0)
    homes = topo.where("house_id is not null")
    reached = F.explode(F.concat(F.array("id"), F.coalesce("node_path", F.array().cast("array<string>")))).alias("id")
    counts = homes.select(reached).groupBy("id").agg(F.count("*").alias("households"))
    return changed.join(counts, "id", "left").withColumn("households", F.coalesce("households", F.lit(0)))
