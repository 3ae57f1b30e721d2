"""A lasting history of readings from several feeds, stored by day of measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch import schemas as S

#: What makes two readings the same record, whichever feed brought them.
RECORD_COLUMNS = [c for c in S.READING_COLUMNS if c != "seq"]
ARCHIVE_SCHEMA = T.StructType(
    [f for f in S.READING_SCHEMA.fields if f.name != "seq"] + [T.StructField("first_received", T.TimestampNTZType()), T.StructField("deliveries", T.LongType())]
)


def once_each(readings: DataFrame) -> DataFrame:
    """``readings`` without repeated rows, those of one record lying in the same task.

    Adding them to an archive then merges records without another shuffle.
    """
    return readings.repartition("equip_addr", "hse_id", "event_ts", "serl_nbr", "acct_nbr", "node", "ripples").distinct()


def merged_records(rows: DataFrame) -> DataFrame:
    """One row per record: the earliest first_received and the sum of deliveries. Null equals null and NaN equals NaN."""
    merged = rows.groupBy(*RECORD_COLUMNS).agg(F.min("first_received").alias("first_received"), F.sum("deliveries").alias("deliveries"))
    return merged.select(*ARCHIVE_SCHEMA.names)


class ReadingsArchive:
    """The archive in folder ``path``: a part for each delivery, and below it a folder for each day of measurement.

    A delivery is merged within itself and added as a part of its own, so late records of old days rewrite nothing. Adding the same
    delivery again replaces its part. Readers merge the parts of the days that they ask for. :meth:`compact` writes the merged whole as one part.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, readings: DataFrame, received: str, delivery: int) -> None:
        """Add readings; ``received`` names their receive time. Copies of one message must have been removed."""
        rows = readings.select(*RECORD_COLUMNS, F.col(received).cast("timestamp_ntz").alias("first_received"), F.lit(1).cast("long").alias("deliveries"))
        self._write(merged_records(rows), f"{self.path}/part={delivery}")

    def _write(self, rows: DataFrame, path: str) -> None:
        # Rows of one day lie in few files, and a day with very many readings is divided among several tasks.
        dated = rows.withColumn("day", F.to_date("event_ts")).hint("rebalance", "day")
        dated.write.mode("overwrite").partitionBy("day").parquet(path)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("day", T.DateType())])).option("basePath", self.path).parquet(f"{self.path}/part=*")

    def read(self, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
        """The merged records, of all days or of those from ``first_day`` to ``last_day``; only their folders are read.

        Each part is merged within itself, so an archive of one part is read as it is.
        """
        rows = self._rows()
        if first_day:
            rows = rows.where(F.col("day") >= F.lit(first_day).cast("date"))
        if last_day:
            rows = rows.where(F.col("day") <= F.lit(last_day).cast("date"))
        return merged_records(rows) if self._parts() > 1 else rows.select(*ARCHIVE_SCHEMA.names)

    def _parts(self) -> int:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/part=*")
        return len(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))

    def compact(self, path: str) -> ReadingsArchive:
        """Write the merged archive to a new folder and return it; readers of the old one aren't disturbed."""
        whole = ReadingsArchive(self.spark, path)
        whole._write(self.read(), f"{whole.path}/part=0")
        return whole
