"""The streaming health job: telemetry in, readings stored, faults rolled up.

Each micro-batch, inside ``foreachBatch``:

1. parse the batch; rejected messages go to the quarantine;
2. upsert the valid readings into the latest-readings table (greatest
   ``seq`` wins, whatever the batch split or arrival order);
3. find the devices touched by the batch - the households that reported and
   the devices one and two levels above them - and recount each of them from
   **all** the modems beneath it, using the merged readings table;
4. replace those rows in the health table, then publish the pooled status of
   the touched devices into the lookup table and the level-status table.

Every table is a :class:`~plantwatch.sinks.keyed.KeyedTable` whose version is
``batch_id + 1`` (version 0 holds the initial load).  A batch writes only the
rows it changed, as a delta; every ``compact_every`` batches a full snapshot
is written instead.  Each version is derived from the versions below it, so a
batch replayed after a crash rewrites the same files with the same content,
and Spark's checkpoint (offsets and commits) makes sure every message is
read: results never depend on batch boundaries, replays or duplicate
deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch import schemas as S
from plantwatch.functions.rules import VOTE_THRESHOLD
from plantwatch.operators import health as H
from plantwatch.operators.drilldown import device_lookup
from plantwatch.operators.telemetry import latest_flags, triage, triaged_readings, triaged_rejects
from plantwatch.sinks.keyed import KeyedTable, latest_by_key, merge_columns

PREVIEW_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("point", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("row", T.StringType()),
    ]
)

# The eight places where a batch can be previewed, in pipeline order.
PREVIEW_POINTS = (
    "messages",
    "readings",
    "rejects",
    "stored_readings",
    "enriched",
    "household_health",
    "upper_health",
    "status",
)

READING_KEYS = ["hse_id", "equip_addr"]

SEED_SCHEMA = T.StructType(
    [
        T.StructField("hse_id", T.StringType()),
        T.StructField("equip_addr", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("mer_flag", T.IntegerType()),
    ]
)


@dataclass
class HealthTables:
    """The folders of the job's output tables."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def health(self) -> str:
        return f"{self.root}/health"

    @property
    def lookup(self) -> str:
        return f"{self.root}/lookup"

    @property
    def level_status(self) -> str:
        return f"{self.root}/level_status"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def preview(self) -> str:
        return f"{self.root}/preview"

    @property
    def seed_flags(self) -> str:
        return f"{self.root}/seed_flags"


@dataclass
class HealthJob:
    """State-free batch function for ``foreachBatch`` plus the tables it maintains.

    ``topo`` is the stored device-path table (clean devices with
    ``node_path``); it is read once and kept cached for the life of the job.
    """

    spark: SparkSession
    topo: DataFrame
    tables: HealthTables
    threshold: float = VOTE_THRESHOLD
    preview_rows: int = 0
    preview_to_console: bool = False
    keep_versions: int | None = 3
    compact_every: int = 10
    initial_flags: DataFrame | None = None
    _homes: DataFrame | None = field(default=None, init=False)

    def __post_init__(self):
        keep, every = self.keep_versions, self.compact_every
        self.readings = KeyedTable(
            self.spark, self.tables.readings, S.READING_SCHEMA, READING_KEYS, keep, order="seq", compact_every=every
        )
        self.health = KeyedTable(
            self.spark, self.tables.health, S.HEALTH_SCHEMA, ["id", "level"], keep, compact_every=every
        )
        self.lookup = KeyedTable(self.spark, self.tables.lookup, S.LOOKUP_SCHEMA, ["id"], keep, compact_every=every)
        self.level_status = KeyedTable(
            self.spark, self.tables.level_status, S.LEVEL_STATUS_SCHEMA, ["device_of_interest"], keep,
            compact_every=every,
        )
        self.seeds = KeyedTable(self.spark, self.tables.seed_flags, SEED_SCHEMA, READING_KEYS, order="seq")

    # -- set-up ---------------------------------------------------------------

    def homes(self) -> DataFrame:
        """Household devices with their paths, cached for the job."""
        if self._homes is None:
            self._homes = self.topo.filter(F.col("house_id").isNotNull()).select("id", "house_id", "node_path").cache()
        return self._homes

    def prepare(self) -> None:
        """Create every table that does not exist yet (version 0).

        With ``initial_flags`` (hse_id, equip_addr, seq, mer_flag saved by an
        earlier run) the job starts from them: the latest saved flag per modem
        is kept, version 0 of the health, lookup and status tables is the
        roll-up of those flags, and later readings win over a saved flag only
        with a greater ``seq``.
        """
        if self.initial_flags is not None and not self.seeds.exists():
            cols = ["hse_id", "equip_addr", "seq", F.col("mer_flag").cast("int").alias("mer_flag")]
            self.seeds.write(latest_by_key(self.initial_flags.select(*cols), READING_KEYS, "seq"), 0)
        seeded = self.seeds.read()
        health = H.device_health(seeded.select("hse_id", "equip_addr", "mer_flag"), self.homes(), self.threshold)
        status = H.device_status(health, self.threshold)
        self.readings.create_if_absent()
        self.health.create_if_absent(health.select(*S.HEALTH_COLUMNS))
        self.lookup.create_if_absent(device_lookup(self.topo, status))
        self.level_status.create_if_absent(self._level_rows(status))

    def _level_rows(self, status: DataFrame) -> DataFrame:
        next_up = self.topo.select(F.col("id").alias("device_of_interest"), F.get("node_path", 0).alias("_next"))
        return (
            status.select(
                F.col("id").alias("device_of_interest"),
                F.col("flag").alias("mer_flag"),
                F.col("level").alias("topology_level"),
            )
            .join(next_up, "device_of_interest", "left")
            .select("device_of_interest", "mer_flag", F.col("_next").alias("next_device_of_interest"), "topology_level")
        )

    # -- one micro-batch ------------------------------------------------------

    def _preview(self, df: DataFrame, batch_id: int, point: str) -> None:
        if self.preview_rows <= 0:
            return
        if self.preview_to_console:
            print(f"-- batch {batch_id}: {point}")
            df.show(self.preview_rows, truncate=False)
            return
        rows = df.limit(self.preview_rows).select(F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows.select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(point).alias("point"),
            F.row_number().over(_preview_window()).cast("int").alias("row_no"),
            "row",
        )
        out.write.mode("overwrite").parquet(f"{self.tables.preview}/batch={batch_id:012d}/point={point}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of messages (seq, value, ...) to every table.

        The raw batch (with its wide free-text field) is parsed once into
        narrow rows that are persisted; readings and the quarantine both come
        from them.
        Every table is read back from its files, so no lineage outlives a batch.
        """
        version = batch_id + 1
        self._held: list[DataFrame] = []
        try:
            self._process(batch, batch_id, version)
        finally:
            for df in self._held:
                df.unpersist()

    def _keep(self, df: DataFrame) -> DataFrame:
        kept = df.persist()
        self._held.append(kept)
        return kept

    def _process(self, batch: DataFrame, batch_id: int, version: int) -> None:
        self._preview(batch, batch_id, "messages")
        triaged = self._keep(triage(batch))
        rejects = triaged_rejects(triaged)
        rejects.write.mode("overwrite").parquet(f"{self.tables.quarantine}/batch={batch_id:012d}")
        self._preview(rejects, batch_id, "rejects")

        fresh = self._keep(latest_by_key(triaged_readings(triaged), READING_KEYS, "seq"))
        self._preview(fresh, batch_id, "readings")

        # Readings: the batch's latest row per modem is appended; reads keep the greatest seq.
        self.readings.write_changes(fresh, version)
        stored = self.readings.read(before=version + 1)
        self._preview(stored, batch_id, "stored_readings")

        homes = self.homes()
        touched_houses = fresh.select("hse_id").filter(F.col("hse_id").isNotNull()).distinct()
        touched_homes = homes.join(touched_houses.withColumnRenamed("hse_id", "house_id"), "house_id", "left_semi")
        self._preview(touched_homes, batch_id, "enriched")
        touched = touched_homes.select(
            F.explode(
                F.array(
                    F.struct(F.col("id").alias("id"), F.lit(0).alias("level")),
                    F.struct(F.get("node_path", 0).alias("id"), F.lit(1).alias("level")),
                    F.struct(F.get("node_path", 1).alias("id"), F.lit(2).alias("level")),
                )
            ).alias("t")
        ).select("t.id", "t.level").filter(F.col("id").isNotNull()).distinct()
        touched = self._keep(touched)

        # Every household beneath a touched (device, level), and the latest flags of those houses.
        by_level = homes.select(
            "id",
            "house_id",
            "node_path",
            F.explode(
                F.array(
                    F.struct(F.col("id").alias("tid"), F.lit(0).alias("tlevel")),
                    F.struct(F.get("node_path", 0).alias("tid"), F.lit(1).alias("tlevel")),
                    F.struct(F.get("node_path", 1).alias("tid"), F.lit(2).alias("tlevel")),
                )
            ).alias("t"),
        )
        affected = by_level.join(
            touched.select(F.col("id").alias("_tid"), F.col("level").alias("_tlevel")),
            (F.col("t.tid") == F.col("_tid")) & (F.col("t.tlevel") == F.col("_tlevel")),
            "left_semi",
        ).select("id", "house_id", "node_path").distinct()
        houses = affected.select(F.col("house_id").alias("hse_id")).distinct()
        saved = self.seeds.read().join(houses, "hse_id", "left_semi")
        heard = stored.join(houses, "hse_id", "left_semi").select("hse_id", "equip_addr", "seq", "mer_flag")
        flags = latest_flags(saved.unionByName(heard))
        recount = H.device_health(flags, affected, self.threshold).join(touched, ["id", "level"], "left_semi")
        recount = self._keep(recount.select(*S.HEALTH_COLUMNS))
        self._preview(recount.filter(F.col("level") == 0), batch_id, "household_health")
        self._preview(recount.filter(F.col("level") > 0), batch_id, "upper_health")

        # Health: the recounted rows replace their keys.
        self.health.write_changes(recount, version)

        touched_ids = touched.select("id").distinct()
        health = self.health.read(before=version + 1).join(touched_ids, "id", "left_semi")
        status = self._keep(H.device_status(health, self.threshold))
        self._preview(status, batch_id, "status")

        # Lookup: flag and level of the touched devices change, their other columns stay.
        current = self.lookup.read(before=version).join(status.select("id"), "id", "left_semi")
        updates = status.select("id", F.col("flag").alias("mer_flag"), F.col("level").alias("topology_level"))
        self.lookup.write_changes(merge_columns(current, updates, "id", ["mer_flag", "topology_level"]), version)

        self.level_status.write_changes(self._level_rows(status), version)

    # -- reading the results --------------------------------------------------

    def quarantine(self) -> DataFrame:
        """Every rejected message once, with its reason."""
        try:
            rows = self.spark.read.schema(S.REJECT_SCHEMA).parquet(f"{self.tables.quarantine}/batch=*")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], S.REJECT_SCHEMA)
        return rows.dropDuplicates(["seq"])

    def previews(self) -> DataFrame:
        """The preview rows of every batch and point."""
        return self.spark.read.schema(PREVIEW_SCHEMA).parquet(f"{self.tables.preview}/batch=*/point=*")


def _preview_window():
    from pyspark.sql import Window

    return Window.orderBy(F.lit(1))


def start_health_stream(
    job: HealthJob,
    messages: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
):
    """Start the streaming query: ``messages`` is a streaming DataFrame with ``seq`` and ``value``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: a
    micro-batch every 10 seconds).  Offsets and commits live in
    ``checkpoint``; restarting with the same folder resumes where the last
    committed batch ended.
    """
    job.prepare()
    writer = (
        messages.writeStream.foreachBatch(job.process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
