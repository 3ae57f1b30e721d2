"""Drill-down operators over the device lookup table.

All of them answer many requests at once as joins: upstream walks explode a
requested device's stored path and join back to the lookup; downstream
searches explode every device's path into (device, ancestor, hop) rows and
equi-join the requested ids on the ancestor.  No subtree is gathered on the
driver, and no request list is looped over.  Requests are usually a small
table; adaptive execution turns their joins into broadcast joins when their
measured size allows it, and keeps shuffle joins (splitting skewed
partitions) when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.operators.topology import ancestry

RED = "#FF0000"
GREEN = "#008000"

UPSTREAM_COLUMNS = ["id", "device_type", "gnis_id", "latitude", "longitude", "house_id", "node_number", "mer_flag"]


def device_lookup(topo: DataFrame, status: DataFrame) -> DataFrame:
    """The keyed lookup table: clean device columns, path, health flag and level."""
    st = status.select("id", F.col("flag").alias("mer_flag"), F.col("level").alias("topology_level"))
    return topo.join(st, "id", "left").select(
        "id",
        "device_type",
        "gnis_id",
        "latitude",
        "longitude",
        "house_id",
        "node_number",
        "upstream_device_id",
        "node_path",
        F.col("mer_flag").cast("int").alias("mer_flag"),
        F.col("topology_level").cast("int").alias("topology_level"),
    )


def found_requests(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests whose (trimmed) device id is a lookup id: (request_id, device_id, node_path)."""
    return requests.join(
        lookup.select(F.col("id").alias("device_id"), "node_path"), "device_id", "inner"
    ).select("request_id", "device_id", "node_path")


def upstream_devices(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """The device (hop 0) and each ancestor (hop k) per found request, with attributes."""
    found = found_requests(requests, lookup)
    hops = found.select(
        "request_id",
        F.posexplode(F.concat(F.array(F.col("device_id")), F.coalesce("node_path", F.array().cast("array<string>")))).alias(
            "hop", "id"
        ),
    )
    return hops.join(lookup.select(*UPSTREAM_COLUMNS), "id", "inner").select(
        "request_id", F.col("hop").cast("int").alias("hop"), *UPSTREAM_COLUMNS
    )


def downstream_devices(requests: DataFrame, lookup: DataFrame, stored=None) -> DataFrame:
    """Every device below each found request, with its distance in hops.

    Without ``stored`` the closure is derived from the lookup's paths.  With
    ``stored`` = (ancestry table, bucket function) the requests join the
    stored ancestry on (bucket, ancestor), and only the bucket folders holding
    requested ids are read: the set of requested bucket numbers (at most the
    number of buckets) is fetched first and becomes a partition filter.  A
    requested id appears as an ancestor only when it is a lookup device, so
    joining the requests directly gives the found requests' rows.
    """
    cols = ["request_id", "id", "hop", "device_type", "upstream_device_id", "house_id", "mer_flag"]
    if stored is not None:
        table, bucket = stored
        asked = requests.select("request_id", F.col("device_id").alias("ancestor")).withColumn(
            "_bucket", bucket(F.col("ancestor"))
        )
        wanted = [r[0] for r in asked.select("_bucket").distinct().collect()]
        pruned = table.filter(F.col("_bucket").isin(wanted))
        return pruned.join(asked, ["_bucket", "ancestor"], "inner").select(*cols)
    found = found_requests(requests, lookup).select("request_id", F.col("device_id").alias("ancestor"))
    closure = ancestry(lookup, ["device_type", "upstream_device_id", "house_id", "mer_flag"])
    return closure.join(found, "ancestor", "inner").select(*cols)


def _point(lat, lng):
    return F.struct(lat.cast("double").alias("lat"), lng.cast("double").alias("lng"))


def _coords(lookup: DataFrame, prefix: str) -> DataFrame:
    return lookup.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias(f"{prefix}id"), F.col("latitude").alias(f"{prefix}lat"), F.col("longitude").alias(f"{prefix}lng")
    )


def _ordered_points(df: DataFrame, keys: list[str]) -> DataFrame:
    # Sort (order, point) pairs inside each small group and keep the points.
    pts = F.sort_array(F.collect_list(F.struct(F.col("_ord"), _point(F.col("_lat"), F.col("_lng")).alias("p"))))
    return df.groupBy(*keys).agg(F.transform(pts, lambda s: s["p"]).alias("route"))


def upstream_route(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Ordered (lat, lng) points from each found device up to its root."""
    up = upstream_devices(requests, lookup)
    located = up.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "request_id", F.col("hop").alias("_ord"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng")
    )
    routes = _ordered_points(located, ["request_id"])
    found = found_requests(requests, lookup).select("request_id")
    empty = F.array().cast("array<struct<lat:double,lng:double>>")
    return found.join(routes, "request_id", "left").select(
        "request_id",
        F.coalesce("route", empty).alias("route"),
        F.size(F.coalesce("route", empty)).cast("int").alias("points"),
    )


def first_descendants(requests: DataFrame, lookup: DataFrame, limit: int = 300, stored=None) -> DataFrame:
    """Per request, the downstream devices with the smallest (hop, id), at most ``limit``.

    A ``row_number() <= limit`` filter: Spark plans it with a per-partition
    group limit before the shuffle, so even a request on a root sends at most
    ``limit`` rows per partition.
    """
    down = downstream_devices(requests, lookup, stored)
    w = Window.partitionBy("request_id").orderBy("hop", "id")
    return down.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= limit).drop("_rank")


def _route_chains(chosen: DataFrame, lookup: DataFrame) -> DataFrame:
    # (request_id, id, hop, chain): the descendant followed by its ancestors up to the requested device.
    paths = lookup.select("id", "node_path")
    return chosen.select("request_id", "id", "hop").join(paths, "id", "inner").select(
        "request_id", "id", "hop", F.concat(F.array(F.col("id")), F.slice("node_path", 1, F.col("hop"))).alias("chain")
    )


def downstream_routes(requests: DataFrame, lookup: DataFrame, limit: int = 300, stored=None) -> DataFrame:
    """Routes from the first ``limit`` descendants back up to each requested device.

    Each route is at most one path long, so it is grouped per (request,
    descendant); devices without both coordinates are skipped (``collect_list``
    drops the NULL points), leaving an empty route when none is located.
    """
    chains = _route_chains(first_descendants(requests, lookup, limit, stored), lookup)
    steps = chains.select("request_id", "id", "hop", F.posexplode("chain").alias("_ord", "device"))
    located = steps.join(_coords(lookup, "_"), steps["device"] == F.col("_id"), "left")
    point = F.when(
        F.col("_lat").isNotNull() & F.col("_lng").isNotNull(),
        F.struct(F.col("_ord"), _point(F.col("_lat"), F.col("_lng")).alias("p")),
    )
    return located.groupBy("request_id", "id", "hop").agg(
        F.transform(F.sort_array(F.collect_list(point)), lambda s: s["p"]).alias("route")
    )


def route_segments(requests: DataFrame, lookup: DataFrame, limit: int = 300, stored=None) -> DataFrame:
    """Distinct (child, parent) steps of the chosen downstream routes, both ends located."""
    chains = _route_chains(first_descendants(requests, lookup, limit, stored), lookup)
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("hop") - 1),
        lambda i: F.struct(F.element_at("chain", i + 1).alias("from_id"), F.element_at("chain", i + 2).alias("to_id")),
    )
    segs = chains.select("request_id", F.explode(pairs).alias("_s")).select("request_id", "_s.from_id", "_s.to_id")
    return (
        segs.distinct()
        .join(_coords(lookup, "from_"), "from_id", "inner")
        .join(_coords(lookup, "to_"), "to_id", "inner")
        .select("request_id", "from_id", "to_id", "from_lat", "from_lng", "to_lat", "to_lng")
    )


def map_markers(requests: DataFrame, lookup: DataFrame, stored=None) -> DataFrame:
    """One coloured marker per distinct located device upstream or downstream of each request."""
    up = upstream_devices(requests, lookup).select("request_id", "id")
    down = downstream_devices(requests, lookup, stored).select("request_id", "id")
    devices = up.unionByName(down).distinct()
    attrs = lookup.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "gnis_id", "device_type", "latitude", "longitude", "mer_flag"
    )
    return devices.join(attrs, "id", "inner").select(
        "request_id",
        "id",
        "gnis_id",
        "device_type",
        "latitude",
        "longitude",
        F.when(F.col("mer_flag") == 1, F.lit(RED)).otherwise(F.lit(GREEN)).alias("color"),
        F.concat(
            F.lit("id: "),
            F.col("id"),
            F.lit(", gnis: "),
            F.coalesce("gnis_id", F.lit("")),
            F.lit(", type: "),
            F.coalesce("device_type", F.lit("")),
        ).alias("label"),
    )


def traversal_summary(requests: DataFrame, lookup: DataFrame, stored=None) -> DataFrame:
    """Per request, direction and hop: number of devices and their sorted ids."""
    up = upstream_devices(requests, lookup).select("request_id", F.lit("upstream").alias("direction"), "hop", "id")
    down = downstream_devices(requests, lookup, stored).select(
        "request_id", F.lit("downstream").alias("direction"), "hop", "id"
    )
    return up.unionByName(down).groupBy("request_id", "direction", "hop").agg(
        F.count(F.lit(1)).cast("long").alias("devices"), F.sort_array(F.collect_list("id")).alias("ids")
    )


def device_by_id(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """The whole lookup row of each found request."""
    cols = [c for c in lookup.columns]
    return requests.select("request_id", F.col("device_id").alias("id")).join(lookup, "id", "inner").select(
        "request_id", *cols
    )


def devices_by_ids(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Display columns for the distinct set of requested ids (a semi-join)."""
    ids = requests.select(F.col("device_id").alias("id"))
    return lookup.join(ids, "id", "left_semi").select(
        "id", "device_type", "gnis_id", "latitude", "longitude", "house_id", "node_number", "upstream_device_id", "mer_flag"
    )


def flagged_devices(lookup: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` red devices with the smallest ids (a top-k, not a full sort)."""
    return (
        lookup.filter(F.col("mer_flag") == 1)
        .orderBy("id")
        .limit(n)
        .select("id", "device_type", "latitude", "longitude", "house_id", "mer_flag")
    )


def children_of(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Direct children of each requested id (a device whose parent is itself is its own child)."""
    kids = clean.select(F.col("upstream_device_id").alias("device_id"), "id", "device_type")
    return requests.select("request_id", "device_id").join(kids, "device_id", "inner").select(
        "request_id", "id", "device_type"
    )


def drill_request_summary(requests: DataFrame, lookup: DataFrame, stored=None) -> DataFrame:
    """Every request answered in one pass: found, upstream size, downstream size and red below."""
    up = upstream_devices(requests, lookup).groupBy("request_id").agg(F.count(F.lit(1)).alias("upstream"))
    down = downstream_devices(requests, lookup, stored).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("downstream"), F.count(F.when(F.col("mer_flag") == 1, 1)).alias("red_downstream")
    )
    found = found_requests(requests, lookup).select("request_id", F.lit(True).alias("_found"))
    return (
        requests.select("request_id", "device_id")
        .join(found, "request_id", "left")
        .join(up, "request_id", "left")
        .join(down, "request_id", "left")
        .select(
            "request_id",
            "device_id",
            F.coalesce("_found", F.lit(False)).alias("found"),
            F.coalesce("upstream", F.lit(0)).cast("long").alias("upstream"),
            F.coalesce("downstream", F.lit(0)).cast("long").alias("downstream"),
            F.coalesce("red_downstream", F.lit(0)).cast("long").alias("red_downstream"),
        )
    )


def as_strings(df: DataFrame) -> DataFrame:
    """Every column as trimmed text, arrays joined by '|', NULL as ''; names kept."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "array":
            text = F.array_join(c, "|")
        else:
            text = c.cast("string")
        if field.dataType.typeName() in ("double", "float"):
            # Very small and large numbers come as 1.0E-4; write them out, with at least one decimal.
            plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
            text = F.when(F.contains(text, F.lit("E")), F.coalesce(plain, text)).otherwise(text)
        cols.append(F.coalesce(F.trim(text), F.lit("")).alias(field.name))
    return df.select(*cols)


def red_devices_by_type(lookup: DataFrame) -> DataFrame:
    """Devices, reporting devices and red devices per type."""
    return lookup.groupBy("device_type").agg(
        F.count(F.lit(1)).cast("long").alias("devices"),
        F.count("mer_flag").cast("long").alias("reporting"),
        F.count(F.when(F.col("mer_flag") == 1, 1)).cast("long").alias("red"),
    )
