"""What happened over time: when devices were red, and how their signal moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.rules import VOTE_THRESHOLD, vote_flag
from plantwatch.operators.health import UPPER_LEVELS
from plantwatch.operators.sequence import ranged, running_sums, with_previous
from plantwatch.storage import cut_lineage


def vote_changes(readings: DataFrame) -> DataFrame:
    """Readings that change their house's vote: (seq, recv_ts, hse_id, total, red), the last two being what the reading adds.

    A modem's first reading adds a modem; after that only a changed flag counts, so most readings give no row.
    """
    r = readings.select("seq", "recv_ts", "hse_id", "equip_addr", F.col("mer_flag").cast("long").alias("mer_flag"))
    before = with_previous(r, ["hse_id", "equip_addr"], "seq", "mer_flag", "_prev")
    change = before.select(
        "seq",
        "recv_ts",
        "hse_id",
        F.when(F.col("_prev").isNull(), 1).otherwise(0).cast("long").alias("total"),
        (F.col("mer_flag") - F.coalesce("_prev", F.lit(0))).alias("red"),
    )
    return change.where("total != 0 or red != 0")


def device_red_periods(
    readings: DataFrame, households: DataFrame, threshold: float = VOTE_THRESHOLD, levels: tuple[int, ...] = UPPER_LEVELS
) -> DataFrame:
    """Every unbroken stretch in which a device was red: (id, level, start_seq, started, end_seq, ended, peak_red).

    ``readings`` has one row per seq with recv_ts. A stretch begins with the reading that made the device red and ends with the one that made it healthy again;
    end_seq and ended are null while it is still red. peak_red is the greatest number of red modems in between. Levels are
    those of the health roll-up.

    Only changes of a house's vote travel to the devices above it. They are summed up in order, with a device's history cut into ranges of ``seq``, so a root
    above a third of the plant is spread over many tasks.
    """
    changes = vote_changes(readings)
    homes = households.select("id", "house_id", "node_path")
    above = [F.struct(F.lit(level).alias("level"), F.get("node_path", level - 1).alias("id")) for level in levels]
    targets = F.explode(F.array(F.struct(F.lit(0).alias("level"), F.col("id")), *above)).alias("to")
    events = changes.join(homes, changes["hse_id"] == homes["house_id"]).select(targets, "seq", "recv_ts", "total", "red").where("to.id is not null")
    # A reading of a house with several devices reaches the device above them once for each.
    steps = events.groupBy(F.col("to.id").alias("id"), F.col("to.level").alias("level"), "seq").agg(
        F.max("recv_ts").alias("recv_ts"), F.sum("total").alias("more"), F.sum("red").alias("more_red")
    )
    keys = ["id", "level"]
    counted = running_sums(ranged(steps, keys, "seq"), keys, "seq", {"total": F.col("more"), "red": F.col("more_red")})
    voted = cut_lineage(counted.withColumn("flag", vote_flag("red", "total", threshold)), "running-votes")
    flagged = cut_lineage(with_previous(voted, keys, "seq", "flag", "before").withColumn("before", F.coalesce("before", F.lit(0))), "flag-changes")
    opens = F.when((F.col("flag") == 1) & (F.col("before") == 0), 1).otherwise(0).cast("long")
    numbered = running_sums(flagged, keys, "seq", {"stretch": opens}).where("flag = 1 or before = 1")
    at = F.struct("seq", "recv_ts")
    found = numbered.groupBy(*keys, "stretch").agg(
        F.min(F.when(F.col("flag") == 1, at)).alias("start"), F.min(F.when(F.col("flag") == 0, at)).alias("end"), F.max(F.when(F.col("flag") == 1, F.col("red"))).alias("peak_red")
    )
    return found.select(
        "id",
        F.col("level").cast("int").alias("level"),
        F.col("start.seq").alias("start_seq"),
        F.col("start.recv_ts").alias("started"),
        F.col("end.seq").alias("end_seq"),
        F.col("end.recv_ts").alias("ended"),
        "peak_red",
    )


def signal_decline(records: DataFrame, households: DataFrame, devices: DataFrame) -> DataFrame:
    """How fast the signal beneath each upstream device moves: (id, device_type, records, slope), slope in SNR per day.

    ``records`` has one row for each reading; those without event_ts or a finite SNR are left out. Times and signals are taken relative to each
    modem's own means, so that differences between modems don't look like a trend. The sums behind the slope add up, so they are made per modem, merged per house and
    only then sent up the tree. slope is null if no modem has readings of different times.
    """
    snr = F.col("equip_stats_snr_val").cast("double")
    # Days are counted from a recent date, which keeps the digits for what differs.
    day = (F.unix_micros(F.col("event_ts").cast("timestamp")) - F.lit(1_767_225_600_000_000)) / F.lit(86_400_000_000.0)
    usable = records.where(F.col("event_ts").isNotNull() & F.coalesce(F.abs(snr) < float("inf"), F.lit(False)) & ~F.isnan(snr))
    points = usable.select("hse_id", "equip_addr", day.alias("x"), snr.alias("y"))
    modems = points.groupBy("hse_id", "equip_addr").agg(F.count("*").alias("n"), F.var_pop("x").alias("xx"), F.covar_pop("x", "y").alias("xy"))
    houses = modems.groupBy("hse_id").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("xx")).alias("xx"), F.sum(F.col("n") * F.col("xy")).alias("xy"))
    homes = households.select("house_id", F.explode("node_path").alias("id"))
    sums = houses.join(homes, houses["hse_id"] == homes["house_id"]).groupBy("id").agg(F.sum("n").alias("records"), F.sum("xx").alias("xx"), F.sum("xy").alias("xy"))
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).alias("slope")
    return sums.join(devices.select("id", "device_type"), "id", "left").select("id", "device_type", "records", slope)
