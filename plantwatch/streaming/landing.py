"""Landing the telemetry topic into a raw table exactly once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch import schemas as S

_COLUMNS = ["seq", "topic", "recv_ts", "value"]


def start_landing(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Append each distinct ``seq`` once to a Parquet table, however late or in however many batches it arrives.

    The table is partitioned by receive date and batch. Copies of a message carry the same receive time, so a batch is
    compared only with the dates that it holds itself. A batch that is run again after a failure overwrites its own
    folders. Replays under a new seq are different messages and are kept. Read the table with :func:`read_landed`.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*_COLUMNS, F.to_date("recv_ts").alias("recv_date")).dropDuplicates(["seq"])
        # One row for each day that the batch holds.
        dates = [r.recv_date for r in batch.select(F.to_date("recv_ts").alias("recv_date")).distinct().collect()]
        landed = _landed(spark, table_path)
        if landed is not None:
            same_days = F.col("recv_date").isin([d for d in dates if d]) | F.col("recv_date").isNull()
            seen = landed.where((F.col("batch") < batch_id) & same_days).select("seq")
            rows = rows.join(seen, "seq", "left_anti")
        rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "recv_date", "batch"
        ).parquet(table_path)

    return (
        messages.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def _landed(spark: SparkSession, table_path: str) -> DataFrame | None:
    schema = T.StructType([*S.WIRE_LINE_SCHEMA, T.StructField("recv_date", T.DateType()), T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed messages: (seq, topic, recv_ts, value), one row per seq."""
    landed = _landed(spark, table_path)
    return spark.createDataFrame([], S.WIRE_LINE_SCHEMA) if landed is None else landed.select(*_COLUMNS)
