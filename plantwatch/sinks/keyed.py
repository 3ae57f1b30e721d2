"""Keyed tables on plain Parquet: upserts written as numbered snapshots.

A keyed table is a folder of complete snapshots ``v=<version>``.  Writing
version ``n`` means: read the newest complete version below ``n``, merge the
changes into it with one keyed aggregation or join, and write the result to
``v=<n>`` in overwrite mode.  A snapshot is complete once Spark's committer
has written its ``_SUCCESS`` marker; readers take the newest complete one and
never read a folder that is being written.

Because version ``n`` is always rebuilt from the versions below ``n``,
writing the same version twice (a micro-batch replayed after a failure) gives
the same table: the writes are idempotent.  Plain Parquet has no MERGE, so
each version rewrites the table; a deployment with a table format that has
MERGE (or a JDBC store, see :mod:`plantwatch.sources.jdbc`) can swap in the
same merge expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_by_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (whole row kept).

    A hash aggregate of ``max(struct(order, ...))`` with map-side partial
    aggregation; NULL keys form their own group.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    last = F.max(F.struct(order, *others)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, F.col(f"_last.{order}").alias(order), *[
        F.col(f"_last.{c}").alias(c) for c in others
    ]).select(*df.columns)


def replace_rows(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Whole-row upsert where each change replaces the current row of its key."""
    cond: Column | None = None
    for k in keys:
        c = current[k].eqNullSafe(changes[k])
        cond = c if cond is None else cond & c
    kept = current.join(changes.select(*keys), cond, "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def merge_columns(current: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set ``columns`` from ``updates`` by ``key``; keep every other column.

    Keys missing from ``current`` are inserted with the other columns NULL;
    rows without an update are untouched.  One full outer join on the key.
    """
    upd = updates.select(F.col(key).alias("_uk"), *[F.col(c).alias(f"_u_{c}") for c in columns]).withColumn(
        "_has", F.lit(True)
    )
    joined = current.join(upd, current[key] == upd["_uk"], "full_outer")
    out = []
    for field in current.schema.fields:
        name = field.name
        if name == key:
            out.append(F.coalesce(current[key], F.col("_uk")).alias(key))
        elif name in columns:
            out.append(
                F.when(F.col("_has"), F.col(f"_u_{name}")).otherwise(current[name]).cast(field.dataType).alias(name)
            )
        else:
            out.append(current[name])
    return joined.select(*out)


class KeyedTable:
    """A keyed table kept as numbered Parquet snapshots and deltas in ``path``.

    ``v=<n>`` folders are complete snapshots; ``d=<n>`` folders hold only the
    rows changed at version ``n``.  :meth:`write_changes` appends a delta and,
    every ``compact_every`` versions, writes a full snapshot instead, so a
    stream writes what it changed rather than the whole table each batch.
    Reading merges the newest snapshot with the deltas after it: the row with
    the greatest ``order`` column wins when one is given (e.g. ``seq``),
    otherwise the row of the newest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: list[str],
        keep_versions: int | None = None,
        order: str | None = None,
        compact_every: int = 10,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.keep_versions = keep_versions
        self.order = order
        self.compact_every = max(1, compact_every)
        self._written: list[tuple[str, int]] = []

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def delta_path(self, version: int) -> str:
        return f"{self.path}/d={version:012d}"

    def _complete(self, prefix: str) -> list[int]:
        root, fs = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _SUCCESS)
                if fs.exists(marker):
                    found.append(int(name[len(prefix):]))
        return sorted(found)

    def versions(self) -> list[int]:
        """Complete snapshot versions, ascending."""
        return self._complete("v=")

    def deltas(self) -> list[int]:
        """Complete delta versions, ascending."""
        return self._complete("d=")

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of the newest version below ``before`` (all versions when ``None``)."""
        snaps = [v for v in self.versions() if before is None or v < before]
        base_version = snaps[-1] if snaps else -1
        deltas = [d for d in self.deltas() if d > base_version and (before is None or d < before)]
        parts = []
        if snaps:
            parts.append(
                self.spark.read.schema(self.schema).parquet(self.version_path(base_version)).withColumn(
                    "_version", F.lit(base_version)
                )
            )
        for d in deltas:
            parts.append(
                self.spark.read.schema(self.schema).parquet(self.delta_path(d)).withColumn("_version", F.lit(d))
            )
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        if len(parts) == 1:
            return parts[0].drop("_version")
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        order = self.order or "_version"
        if self.order:
            rows = rows.drop("_version")
        return latest_by_key(rows, self.keys, order).select(*[f.name for f in self.schema.fields])

    def _cast(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the full snapshot ``version`` (overwriting an unfinished or repeated write of it)."""
        self._cast(df).write.mode("overwrite").parquet(self.version_path(version))
        self._remember("v", version)

    def write_changes(self, changes: DataFrame, version: int) -> None:
        """Record the rows changed at ``version``: a delta, or a full snapshot every ``compact_every`` versions."""
        changes = self._cast(changes)
        if version % self.compact_every == 0 or not self.exists():
            current = self.read(before=version)
            if self.order:
                merged = latest_by_key(current.unionByName(changes), self.keys, self.order)
            else:
                merged = replace_rows(current, changes, self.keys)
            self.write(merged, version)
        else:
            changes.write.mode("overwrite").parquet(self.delta_path(version))
            self._remember("d", version)

    def _remember(self, kind: str, version: int) -> None:
        if (kind, version) not in self._written:
            self._written.append((kind, version))
        self._drop_old_versions()

    def _drop_old_versions(self) -> None:
        """Delete snapshots and deltas this object wrote earlier in this run that no read needs.

        The newest ``keep_versions`` snapshots it wrote are kept, with every
        delta after the oldest of them; versions written by other runs or
        writers are never touched.
        """
        if not self.keep_versions:
            return
        snaps = sorted(v for k, v in self._written if k == "v")
        if len(snaps) <= self.keep_versions:
            return
        floor = snaps[-self.keep_versions]
        for kind, version in list(self._written):
            if version < floor:
                target = self.version_path(version) if kind == "v" else self.delta_path(version)
                path, fs = _fs(self.spark, target)
                fs.delete(path, True)
                self._written.remove((kind, version))

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Write version 0 from ``df`` (or empty) unless some version exists."""
        if not self.exists():
            self.write(df if df is not None else self.spark.createDataFrame([], self.schema), 0)
