"""Publishing readings as wire records, keyed by household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.telemetry import wire_record_text


def keyed_records(latest: DataFrame) -> DataFrame:
    """(key, value): key is the household, value the encoded wire record (a narrow projection)."""
    return latest.select(F.col("hse_id").alias("key"), wire_record_text().alias("value"))


def publish_to_folder(records: DataFrame, path: str) -> None:
    """Write (key, value) records as JSON lines, one folder per publish."""
    records.select("key", "value").write.mode("overwrite").json(path)


def publish_to_kafka(records: DataFrame, brokers: str, topic: str) -> None:
    """Send (key, value) records to a Kafka topic; needs the Spark Kafka connector on the classpath."""
    (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
