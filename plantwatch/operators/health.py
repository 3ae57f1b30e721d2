"""Fault roll-up: majority votes of modem flags from households up the tree.

The roll-up is a recount: from the latest flag of every modem it derives, per
device and level, how many modems report beneath it (``total``) and how many
of them are red (``red``); ``flag`` is 1 when ``red / total`` reaches the
threshold.  A level is a distance from a household (0 the household device,
1 its parent, 2 its grandparent), so a device in a tap cascade can have rows
at two levels.

Every aggregation here is a hash aggregate with map-side partial
aggregation: a household with hundreds of modems, or a root above a third
of the plant, is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.rules import VOTE_THRESHOLD, vote_flag
from plantwatch.operators.topology import ancestry

UPPER_LEVELS = (1, 2)


def _with_flag(df: DataFrame, threshold: float) -> DataFrame:
    return df.withColumn("flag", vote_flag("red", "total", threshold))


def household_votes(flags: DataFrame) -> DataFrame:
    """Modems and red modems per reported house: (hse_id, total, red)."""
    return flags.groupBy("hse_id").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.sum(F.col("mer_flag").cast("long")).alias("red"),
    )


def reporting_households(flags: DataFrame, households: DataFrame) -> DataFrame:
    """Level-0 counts on each household device whose house reports.

    ``households`` needs ``id``, ``house_id`` and ``node_path``; the house id
    is matched exactly.  Returns (id, house_id, node_path, total, red).
    """
    votes = household_votes(flags)
    homes = households.select("id", "house_id", "node_path")
    return homes.join(votes, homes["house_id"] == votes["hse_id"], "inner").select(
        "id", "house_id", "node_path", "total", "red"
    )


def device_health(
    flags: DataFrame,
    households: DataFrame,
    threshold: float = VOTE_THRESHOLD,
    levels: tuple[int, ...] = UPPER_LEVELS,
) -> DataFrame:
    """Health rows (id, level, total, red, flag), weighting each level by modems.

    ``flags`` has one row per modem (hse_id, equip_addr, mer_flag).  Each
    reporting household contributes its counts to itself at level 0 and to
    element ``L`` of its path at level ``L``; one aggregation sums them all.
    """
    base = reporting_households(flags, households)
    targets = [F.struct(F.lit(0).alias("level"), F.col("id").alias("target"))]
    for level in levels:
        targets.append(F.struct(F.lit(level).alias("level"), F.get(F.col("node_path"), level - 1).alias("target")))
    spread = base.select(F.explode(F.array(*targets)).alias("_t"), "total", "red").filter(
        F.col("_t.target").isNotNull()
    )
    rows = spread.groupBy(F.col("_t.target").alias("id"), F.col("_t.level").cast("int").alias("level")).agg(
        F.sum("total").cast("long").alias("total"), F.sum("red").cast("long").alias("red")
    )
    return _with_flag(rows, threshold)


def health_by_children(
    flags: DataFrame, households: DataFrame, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """Health where each reporting child has one vote at levels 1 and 2.

    Level 0 equals :func:`device_health`.  Level 1 counts a parent's reporting
    household devices and the red ones; level 2 counts the distinct parents
    (element 1 of a household path whose element 2 is the device) and those
    whose level-1 flag is 1.
    """
    base = reporting_households(flags, households)
    level0 = _with_flag(base.select("id", F.lit(0).alias("level"), "total", "red"), threshold)
    homes = base.select(
        F.get("node_path", 0).alias("parent"),
        F.get("node_path", 1).alias("grandparent"),
        vote_flag("red", "total", threshold).alias("child_flag"),
    )
    level1 = _with_flag(
        homes.filter(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("id"))
        .agg(F.count(F.lit(1)).cast("long").alias("total"), F.sum("child_flag").cast("long").alias("red"))
        .withColumn("level", F.lit(1)),
        threshold,
    )
    pairs = homes.filter(F.col("grandparent").isNotNull()).select("grandparent", "parent").distinct()
    parent_flags = level1.select(F.col("id").alias("parent"), F.col("flag").alias("parent_flag"))
    level2 = _with_flag(
        pairs.join(parent_flags, "parent", "inner")
        .groupBy(F.col("grandparent").alias("id"))
        .agg(F.count(F.lit(1)).cast("long").alias("total"), F.sum("parent_flag").cast("long").alias("red"))
        .withColumn("level", F.lit(2)),
        threshold,
    )
    cols = ["id", F.col("level").cast("int").alias("level"), "total", "red", "flag"]
    return level0.select(*cols).unionByName(level1.select(*cols)).unionByName(level2.select(*cols))


def level_contributions(health: DataFrame, topo: DataFrame) -> DataFrame:
    """Re-key level 0 and level 1 rows to the device above them.

    Returns (parent, child, level, flag, total, red) where ``level`` is the
    parent's level and the counts are the child's.
    """
    parents = topo.select("id", F.get("node_path", 0).alias("parent"))
    lower = health.filter(F.col("level").isin(0, 1))
    return lower.join(parents, "id", "inner").filter(F.col("parent").isNotNull()).select(
        "parent",
        F.col("id").alias("child"),
        (F.col("level") + 1).cast("int").alias("level"),
        "flag",
        "total",
        "red",
    )


def device_status(health: DataFrame, threshold: float = VOTE_THRESHOLD) -> DataFrame:
    """One status row per device: counts pooled over its levels, highest level."""
    pooled = health.groupBy("id").agg(
        F.max("level").cast("int").alias("level"),
        F.sum("total").cast("long").alias("total"),
        F.sum("red").cast("long").alias("red"),
    )
    return _with_flag(pooled, threshold).select("id", "level", "total", "red", "flag")


def all_level_health(flags: DataFrame, households: DataFrame, threshold: float = VOTE_THRESHOLD) -> DataFrame:
    """Roll households up to every ancestor, not only two levels.

    Returns (id, households, red_households, total, red, flag) for each
    reporting household device and each device on a reporting household's
    path.
    """
    base = reporting_households(flags, households).withColumn("home_flag", vote_flag("red", "total", threshold))
    # The household itself and every ancestor, in one explode over a single pass of the data.
    targets = F.concat(F.array(F.col("id")), F.coalesce(F.col("node_path"), F.array().cast("array<string>")))
    spread = base.select(F.explode(targets).alias("id"), "total", "red", "home_flag")
    rows = spread.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("households"),
        F.sum("home_flag").cast("long").alias("red_households"),
        F.sum("total").cast("long").alias("total"),
        F.sum("red").cast("long").alias("red"),
    )
    return _with_flag(rows, threshold)


def seeded_flags(prior: DataFrame, readings: DataFrame) -> DataFrame:
    """Latest flag per (hse_id, equip_addr) over saved flags and new readings, by ``seq``."""
    cols = ["hse_id", "equip_addr", "seq", F.col("mer_flag").cast("int").alias("mer_flag")]
    both = prior.select(*cols).unionByName(readings.select(*cols))
    return both.groupBy("hse_id", "equip_addr").agg(
        F.max("seq").alias("seq"), F.max_by("mer_flag", "seq").alias("mer_flag")
    )


def active_flags(
    flags: DataFrame,
    readings: DataFrame,
    idle_seconds: float,
    now=None,
    clock_source: DataFrame | None = None,
) -> DataFrame:
    """Keep the latest flags of houses heard from within ``idle_seconds`` of ``now``.

    ``readings`` carries ``hse_id`` and ``recv_ts``.  ``now`` defaults to the
    greatest ``recv_ts`` of ``clock_source`` (or of ``readings``), computed
    once as a scalar subquery, so nothing goes through the driver.
    """
    if now is None:
        source = clock_source if clock_source is not None else readings
        clock = source.select(F.max("recv_ts")).scalar()
    else:
        clock = F.lit(now).cast("timestamp")
    cutoff = clock - F.make_dt_interval(secs=F.lit(float(idle_seconds)))
    last_heard = readings.groupBy("hse_id").agg(F.max("recv_ts").alias("_last"))
    live = last_heard.filter(F.col("_last") >= cutoff).select(F.col("hse_id").alias("_live"))
    return flags.join(live, flags["hse_id"].eqNullSafe(live["_live"]), "left_semi")


def incremental_vote(readings: DataFrame, threshold: float = VOTE_THRESHOLD) -> DataFrame:
    """The original per-house counter arithmetic, kept for comparison.

    Per house: ``total`` = distinct modems; ``red`` = first flag of the
    house's earliest modem plus, over modems, (last flag - first flag).  Red
    can go negative.  Built from per-modem first/last aggregates, so no group
    is ever sorted or collected.
    """
    per_modem = readings.groupBy("hse_id", "equip_addr").agg(
        F.min("seq").alias("_first_seq"),
        F.min_by("mer_flag", "seq").alias("_first"),
        F.max_by("mer_flag", "seq").alias("_last"),
    )
    per_house = per_modem.groupBy("hse_id").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.sum(F.col("_last") - F.col("_first")).cast("long").alias("_change"),
        F.min_by("_first", "_first_seq").alias("_earliest"),
    )
    return _with_flag(
        per_house.select("hse_id", "total", (F.col("_earliest") + F.col("_change")).cast("long").alias("red")),
        threshold,
    )


def enrich_readings(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Each reading joined to the household devices of its house (exact house id).

    Readings of unknown houses drop out; a house with two devices gives two
    rows.  The reading side is large and skewed (one building can send a tenth
    of all messages); adaptive execution splits a skewed join partition.
    """
    homes = households.select(F.col("house_id").alias("hse_id"), "id", "node_path")
    return readings.select("seq", "hse_id", "equip_addr", "mer_flag", "inhome_wiring_flag").join(
        homes, "hse_id", "inner"
    )


def node_health_summary(households: DataFrame, level0: DataFrame) -> DataFrame:
    """Household health per node label: households, reporting, red, modems, red modems."""
    homes = households.select("id", "node_number").join(
        level0.select("id", "total", "red", "flag"), "id", "left"
    )
    return homes.groupBy("node_number").agg(
        F.count(F.lit(1)).cast("long").alias("households"),
        F.count("total").cast("long").alias("reporting"),
        F.count(F.when(F.col("flag") == 1, 1)).cast("long").alias("red_households"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("modems"),
        F.coalesce(F.sum("red"), F.lit(0)).cast("long").alias("red_modems"),
    )


def impacted_households(status: DataFrame, households: DataFrame, level0: DataFrame) -> DataFrame:
    """Households beneath each red upstream device: (id, household, house_id, hop, household_flag)."""
    red = status.filter((F.col("flag") == 1) & (F.col("level") >= 1)).select(F.col("id").alias("ancestor"))
    below = ancestry(households.select("id", "house_id", "node_path"), ["house_id"])
    hits = below.join(red, "ancestor", "left_semi")
    flags = level0.select(F.col("id").alias("household"), F.col("flag").alias("household_flag"))
    return hits.select(F.col("ancestor").alias("id"), F.col("id").alias("household"), "house_id", "hop").join(
        flags, "household", "left"
    ).select("id", "household", "house_id", "hop", "household_flag")


def wiring_flag_households(latest: DataFrame, households: DataFrame) -> DataFrame:
    """Per reporting household device: latest readings and those with a wiring fault."""
    per_house = latest.groupBy("hse_id").agg(
        F.count(F.lit(1)).cast("long").alias("modems"),
        F.sum(F.col("inhome_wiring_flag").cast("long")).alias("wiring_flagged"),
    )
    homes = households.select("id", "house_id")
    return homes.join(per_house, homes["house_id"] == per_house["hse_id"], "inner").select(
        "id", "house_id", "modems", "wiring_flagged"
    )


def health_updates(readings: DataFrame, threshold: float = VOTE_THRESHOLD, houses: DataFrame | None = None) -> DataFrame:
    """Running (total, red, flag) of each house after every reading, in ``seq`` order.

    ``houses`` (hse_id) limits the result to readings of these houses.

    A modem's first reading adds one to ``total``; every reading moves ``red``
    by the change of that modem's flag.  Both are prefix sums computed with
    range partitioning (see :mod:`plantwatch.operators.sequence`), so a
    building with a huge share of the messages is still spread over many
    tasks. A modem's readings stay in order within its house, so both sums
    share one partitioning by house and ``seq``.
    """
    from plantwatch.operators.sequence import ranged, running_sums, with_previous

    r = readings.select("seq", "hse_id", "equip_addr", F.col("mer_flag").cast("long").alias("mer_flag"))
    prev = with_previous(ranged(r, ["hse_id"], "seq"), ["hse_id", "equip_addr"], "seq", "mer_flag", "_prev")
    deltas = {
        "total": F.when(F.col("_prev").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"),
        "red": (F.col("mer_flag") - F.coalesce(F.col("_prev"), F.lit(0))).cast("long"),
    }
    run = running_sums(prev, ["hse_id"], "seq", deltas, houses)
    return _with_flag(run.select("seq", "hse_id", "total", "red"), threshold)


def modem_flag_flaps(readings: DataFrame) -> DataFrame:
    """Per modem: readings, flag changes, red readings and the last flag."""
    from plantwatch.operators.sequence import with_previous

    prev = with_previous(readings.select("seq", "hse_id", "equip_addr", "mer_flag"), ["hse_id", "equip_addr"], "seq", "mer_flag", "_prev")
    return prev.groupBy("hse_id", "equip_addr").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("mer_flag")), 1)).cast("long").alias("changes"),
        F.sum(F.col("mer_flag").cast("long")).alias("red_readings"),
        F.max_by("mer_flag", "seq").cast("int").alias("last_flag"),
    )
