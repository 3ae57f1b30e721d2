"""Device-tree operators: clean the device file, compute paths to the root.

Paths come from *pointer doubling*: every device starts knowing its parent,
and each round appends the path already known by the furthest ancestor it
knows.  After round ``r`` a device knows ``2**r`` ancestors, so a chain of
depth ``d`` takes about ``log2(d)`` equi-join rounds instead of ``d`` hops, and
no device's subtree is ever collected anywhere.  Each round is written to the
shared checkpoint folder to cut the lineage.  A device whose path meets the
same device twice is in, or below, a cycle; it gets a NULL path and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.text import clean_text
from plantwatch.storage import cut_lineage

_TEXT_COLUMNS = ["id", "device_type", "gnis_id", "house_id", "node_number", "upstream_device_id"]
CLEAN_DEVICE_COLUMNS = [
    "row_no",
    "id",
    "device_type",
    "gnis_id",
    "latitude",
    "longitude",
    "house_id",
    "node_number",
    "upstream_device_id",
]


def clean_devices(devices: DataFrame) -> DataFrame:
    """Trim every text column and turn empty text into NULL; case is kept."""
    cols = []
    for c in CLEAN_DEVICE_COLUMNS:
        if c in _TEXT_COLUMNS:
            cols.append(clean_text(F.col(c).cast("string")).alias(c))
        elif c == "row_no":
            cols.append(F.col(c).cast("long").alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return devices.select(*cols)


def unique_devices(devices: DataFrame, keep: str = "last") -> DataFrame:
    """One cleaned row per trimmed id: the greatest ``row_no`` for 'last', the smallest for 'first'."""
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    clean = clean_devices(devices)
    others = [c for c in CLEAN_DEVICE_COLUMNS if c not in ("row_no", "id")]
    row = F.struct("row_no", *others)
    pick = (F.max(row) if keep == "last" else F.min(row)).alias("_row")
    return clean.groupBy("id").agg(pick).select(
        F.col("_row.row_no").alias("row_no"), "id", *[F.col(f"_row.{c}").alias(c) for c in others]
    )


def _token(id_col, type_col):
    return F.struct(id_col.alias("id"), type_col.alias("device_type"))


def device_paths(clean: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Ancestors of every clean device, nearest first, by pointer doubling.

    Returns ``id, node_path, depth, in_cycle, path_tokens`` where
    ``path_tokens`` holds ``(id, device_type)`` of each ancestor.  A root has
    an empty path; the walk stops before a parent that names no clean device.
    """
    nodes = clean.select("id", F.col("upstream_device_id").alias("parent"))
    parents = clean.select(
        F.col("id").alias("parent"), F.col("device_type").alias("parent_type"), F.lit(True).alias("_known")
    )
    start = nodes.join(parents, "parent", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    self_parent = F.coalesce(F.col("parent") == F.col("id"), F.lit(False))
    state = start.select(
        "id",
        F.when(self_parent, F.lit(None))
        .when(known, F.array(_token(F.col("parent"), F.col("parent_type"))))
        .otherwise(F.array().cast("array<struct<id:string,device_type:string>>"))
        .alias("tokens"),
        F.when(known & ~self_parent, F.col("parent")).alias("nxt"),
        self_parent.alias("cyc"),
    )
    for _ in range(max_rounds):
        state = cut_lineage(state)
        active = state.filter(F.col("nxt").isNotNull())
        if active.isEmpty():
            break
        far = state.select(
            F.col("id").alias("far_id"),
            F.col("tokens").alias("far_tokens"),
            F.col("nxt").alias("far_nxt"),
            F.col("cyc").alias("far_cyc"),
        )
        joined = active.join(far, active["nxt"] == far["far_id"], "inner")
        tokens = F.concat(F.col("tokens"), F.col("far_tokens"))
        ids = F.transform(tokens, lambda t: t["id"])
        cyc = (
            F.col("far_cyc")
            | F.coalesce(F.array_contains(ids, F.col("id")), F.lit(True))
            | (F.size(F.array_distinct(ids)) < F.size(ids))
        )
        stepped = joined.select(
            "id",
            F.when(cyc, F.lit(None)).otherwise(tokens).alias("tokens"),
            F.when(cyc, F.lit(None)).otherwise(F.col("far_nxt")).alias("nxt"),
            cyc.alias("cyc"),
        )
        state = state.filter(F.col("nxt").isNull()).unionByName(stepped)
    else:
        raise RuntimeError(f"device paths did not settle within {max_rounds} rounds")
    return state.select(
        "id",
        F.transform("tokens", lambda t: t["id"]).alias("node_path"),
        F.size("tokens").cast("int").alias("depth"),
        F.col("cyc").alias("in_cycle"),
        F.col("tokens").alias("path_tokens"),
    ).withColumn("depth", F.when(F.col("in_cycle"), F.lit(None).cast("int")).otherwise(F.col("depth")))


def topology(clean: DataFrame, paths: DataFrame) -> DataFrame:
    """Clean devices with their path columns; the stored table every other job reads."""
    return clean.join(paths, "id", "left")


def household_devices(clean: DataFrame) -> DataFrame:
    """Devices that serve a household (non-NULL house id)."""
    return clean.filter(F.col("house_id").isNotNull())


def household_paths(topo: DataFrame) -> DataFrame:
    """Each household device with its ancestors as '<id>_<type>' tokens joined by '|'.

    A household without ancestors gets ''; one in or below a cycle gets NULL.
    """
    token_text = F.transform(
        "path_tokens", lambda t: F.concat(t["id"], F.lit("_"), F.coalesce(t["device_type"], F.lit("")))
    )
    path = F.when(F.col("in_cycle"), F.lit(None).cast("string")).otherwise(F.array_join(token_text, "|"))
    return household_devices(topo).select(
        "id", "house_id", "gnis_id", "latitude", "longitude", "node_number", path.alias("path")
    )


def ancestry(paths: DataFrame, with_columns: list[str] | None = None) -> DataFrame:
    """Closure rows (id, ancestor, hop): ``ancestor`` is element ``hop`` (1-based) of ``id``'s path."""
    extra = with_columns or []
    return paths.filter(F.col("node_path").isNotNull()).select(
        "id", *extra, F.posexplode("node_path").alias("_pos", "ancestor")
    ).select("id", *extra, "ancestor", (F.col("_pos") + 1).cast("int").alias("hop"))


def subtree_sizes(topo: DataFrame) -> DataFrame:
    """Per device not in a cycle: descendants, households among them, deepest hop.

    Aggregates the closure by ancestor with partial aggregation, so a root
    above a third of the plant is summed map-side before the shuffle.
    """
    closure = ancestry(topo, ["house_id"])
    sizes = closure.groupBy(F.col("ancestor").alias("id")).agg(
        F.count(F.lit(1)).alias("descendants"),
        F.count("house_id").alias("households"),
        F.max("hop").cast("int").alias("max_hop"),
    )
    devices = topo.filter(~F.col("in_cycle")).select("id")
    return devices.join(sizes, "id", "left").select(
        "id",
        F.coalesce("descendants", F.lit(0)).cast("long").alias("descendants"),
        F.coalesce("households", F.lit(0)).cast("long").alias("households"),
        "max_hop",
    )


def topology_issues(devices: DataFrame, topo: DataFrame) -> DataFrame:
    """Broken parts of the device file: (id, issue, rows, parent).

    ``repeated_id`` when an id has several file rows, ``missing_parent`` when
    the parent names no clean device, ``cycle`` when the device is in a cycle.
    """
    rows = devices.select(clean_text(F.col("id").cast("string")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    ids = topo.select(F.col("id").alias("upstream_device_id"), F.lit(True).alias("_parent_known"))
    base = (
        topo.select("id", "upstream_device_id", "in_cycle")
        .join(rows, "id", "left")
        .join(ids, "upstream_device_id", "left")
    )
    issue = F.explode(
        F.array_compact(
            F.array(
                F.when(F.col("rows") > 1, F.lit("repeated_id")),
                F.when(
                    F.col("upstream_device_id").isNotNull() & F.col("_parent_known").isNull(),
                    F.lit("missing_parent"),
                ),
                F.when(F.col("in_cycle"), F.lit("cycle")),
            )
        )
    ).alias("issue")
    return base.select("id", issue, F.col("rows").cast("long").alias("rows"), F.col("upstream_device_id").alias("parent"))


def device_type_counts(clean: DataFrame) -> DataFrame:
    """Clean devices per type (NULL its own group): (device_type, devices)."""
    return clean.groupBy("device_type").agg(F.count(F.lit(1)).alias("devices"))
