"""Outage work: devices whose modems have just turned red, and taps chained too long."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outage_candidates(
    readings: DataFrame,
    households: DataFrame,
    devices: DataFrame,
    clock_source: DataFrame,
    window: timedelta = timedelta(days=1),
    now: datetime | None = None,
    min_rise: float = 0.25,
) -> DataFrame:
    """Upstream devices whose share of red modems rose by ``min_rise`` or more from one time window to the next.

    The later window ends at ``now`` (the greatest ``recv_ts`` of ``clock_source`` by default, found by a scalar subquery) and
    the earlier one right before it. In each, a modem counts once, red by its last reading there. Devices without modems in
    both windows are left out. Counts are summed per house before they spread over the devices above it, and again
    before the shuffle, so a device above a third of the plant adds no more than one row per task.
    """
    clock = clock_source.select(F.max("recv_ts")).scalar() if now is None else F.lit(now).cast(readings.schema["recv_ts"].dataType)
    recent = readings.where((F.col("recv_ts") > clock - F.lit(2 * window)) & (F.col("recv_ts") <= clock))
    later = F.col("recv_ts") > clock - F.lit(window)
    modems = recent.groupBy("hse_id", "equip_addr").agg(
        F.max_by("mer_flag", F.when(~later, F.col("seq"))).alias("before"), F.max_by("mer_flag", F.when(later, F.col("seq"))).alias("now")
    )
    counts = ["modems_before", "red_before", "modems_now", "red_now"]
    houses = modems.groupBy("hse_id").agg(
        F.count("before").alias("modems_before"), F.count_if(F.col("before") == 1).alias("red_before"),
        F.count("now").alias("modems_now"), F.count_if(F.col("now") == 1).alias("red_now"),
    )
    above = households.select("house_id", F.explode("node_path").alias("id"))
    sums = above.join(houses, above["house_id"] == houses["hse_id"]).groupBy("id").agg(*(F.sum(c).alias(c) for c in counts))
    # Whole numbers compare the shares without rounding.
    least = Fraction(str(min_rise))
    change = F.col("red_now") * F.col("modems_before") - F.col("red_before") * F.col("modems_now")
    rose = (F.col("modems_before") > 0) & (F.col("modems_now") > 0) & (
        change * least.denominator >= F.col("modems_before") * F.col("modems_now") * least.numerator
    )
    rise = F.col("red_now") / F.col("modems_now") - F.col("red_before") / F.col("modems_before")
    return sums.where(rose).join(devices.select("id", "device_type"), "id").select("id", "device_type", *counts, rise.alias("rise"))


def tap_cascades(topo: DataFrame) -> DataFrame:
    """For each tap, the taps chained beneath it and the households that they serve.

    A chain goes from tap to tap; any other device in between breaks it. Returns id, taps_above, taps (ids in ascending order), longest (taps on
    the longest chain downward, this one included) and households (those right below this tap or one of ``taps``). Taps in or below a
    cycle are left out.
    """
    other = F.array_position(F.transform("path_tokens", lambda t: t["device_type"].eqNullSafe(F.lit("tap"))), False)
    chain = F.when(other == 0, F.col("node_path")).otherwise(F.slice("node_path", F.lit(1), F.greatest(other.cast("int") - 1, F.lit(0))))
    served = topo.where("house_id is not null").groupBy(F.get("node_path", F.lit(0)).alias("parent")).agg(F.count("*").alias("served"))
    taps = topo.where("device_type = 'tap' and node_path is not null").select("id", chain.alias("above"))
    taps = taps.join(served, taps["id"] == served["parent"], "left").select("id", "above", F.coalesce("served", F.lit(0)).alias("served"))
    links = taps.select(F.posexplode(F.concat(F.array("id"), "above")).alias("hop", "top"), "id", "served", F.size("above").alias("taps_above"))
    below = F.when(F.col("hop") > 0, F.col("id"))
    return links.groupBy(F.col("top").alias("id")).agg(
        F.max(F.when(F.col("hop") == 0, F.col("taps_above"))).alias("taps_above"),
        F.array_sort(F.collect_list(below)).alias("taps"),
        (F.max("hop") + 1).alias("longest"),
        F.sum("served").alias("households"),
    )
