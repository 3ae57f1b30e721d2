"""Jobs over the whole history of the plant: outage logs, the readings archive, signal trends, tickets and re-surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import health as H
from plantwatch.operators import history as HI
from plantwatch.operators import repairs as R
from plantwatch.operators import telemetry as TM
from plantwatch.plans import inputs as I
from plantwatch.sinks.archive import ReadingsArchive, once_each
from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage, new_run_dir
from plantwatch.streaming.payloads import payload_readings


def device_red_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each household, tap and amplifier was red."""
    return HI.device_red_periods(I.readings(spark, folder, keep=("recv_ts",)), I.households(I.topology(spark, folder)))


def stored_archive(spark: SparkSession, folder: str) -> ReadingsArchive:
    """Broker telemetry and landed packets merged into one archive, divided by day of measurement."""
    run_dir = new_run_dir(spark, "archive")
    deliveries = ReadingsArchive(spark, f"{run_dir}/deliveries")
    deliveries.add(once_each(I.readings(spark, folder, distinct=False, keep=("recv_ts",))), "recv_ts", 0)
    deliveries.add(payload_readings(read_table(spark, folder, "payloads"), ("landed_ts",)), "landed_ts", 1)
    return deliveries.compact(f"{run_dir}/archive")


def readings_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record once, with its first receive time and the number of deliveries."""
    return stored_archive(spark, folder).read()


def signal_decline(spark: SparkSession, folder: str) -> DataFrame:
    """The trend of the signal beneath each upstream device."""
    topo = I.topology(spark, folder)
    return HI.signal_decline(readings_archive(spark, folder), I.households(topo), topo)


def fault_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """One ticket for each device where the faults of red households begin; the origin of each household is stored as a table."""
    topo = I.topology(spark, folder)
    homes = I.households(topo)
    latest = cut_lineage(TM.latest_readings(I.readings(spark, folder, distinct=False)), "latest-readings")
    level0 = H.device_health(latest, homes, levels=())
    origins = cut_lineage(R.fault_origins(level0, H.all_level_health(latest, homes), homes), "fault-origins")
    return R.fault_tickets(origins, topo, latest)


def resurvey_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the latest lines of the device file changed against the first ones."""
    return R.resurvey_report(I.clean_devices(spark, folder, "first"), I.clean_devices(spark, folder), I.topology(spark, folder))
