"""Reference SQL (DuckDB) for the export, upsert and streaming jobs, used by the tests."""

from plantwatch.plans.base_sql import with_base
from plantwatch.plans.drilldown_sql import DEVICE_LOOKUP_SQL
from plantwatch.plans.health_sql import DEVICE_HEALTH_SQL
from plantwatch.plans.telemetry_sql import LATEST_READINGS_SQL, READING_REJECTS_SQL
from plantwatch.plans.topology_sql import HOUSEHOLD_PATHS_SQL

TOPOLOGY_BUILD_SQL = with_base() + """
SELECT d.id, d.device_type, d.gnis_id, d.latitude, d.longitude, d.house_id, d.node_number, d.upstream_device_id,
       p.node_path, p.depth, p.in_cycle
FROM clean_devices d JOIN device_paths p USING (id)"""

HOUSEHOLD_PATH_FILE_SQL = (
    "SELECT id, COALESCE(house_id, '') AS house_id, COALESCE(gnis_id, '') AS gnis_id, latitude, longitude, "
    "COALESCE(node_number, '') AS node_number, COALESCE(path, '') AS path FROM ("
    + HOUSEHOLD_PATHS_SQL
    + ")"
)

HOUSEHOLD_PATHS_SCAN_SQL = (
    "SELECT id, COALESCE(house_id, '') AS house_id, "
    "CASE WHEN COALESCE(path, '') = '' THEN CAST([] AS VARCHAR[]) "
    "ELSE list_transform(string_split(path, '|'), lambda t: split_part(t, '_', 1)) END AS ancestors FROM ("
    + HOUSEHOLD_PATHS_SQL
    + ")"
)

LOOKUP_BULK_LOAD_SQL = with_base() + """
SELECT d.id, d.device_type, d.gnis_id, d.latitude, d.longitude, d.house_id, d.node_number, d.upstream_device_id,
       COALESCE(p.node_path, CAST([] AS VARCHAR[])) AS node_path, CAST(NULL AS INTEGER) AS mer_flag,
       CAST(NULL AS INTEGER) AS topology_level
FROM clean_devices d JOIN device_paths p USING (id)"""

STATUS_UPSERT_SQL = with_base() + """
SELECT l.id, l.device_type, l.gnis_id, l.latitude, l.longitude, l.house_id, l.node_number, l.upstream_device_id,
       COALESCE(l.node_path, CAST([] AS VARCHAR[])) AS node_path, l.mer_flag, l.topology_level
FROM lookup l"""

LEVEL_STATUS_TABLE_SQL = with_base() + """
SELECT s.id AS device_of_interest, s.flag AS mer_flag, p.node_path[1] AS next_device_of_interest,
       s.level AS topology_level
FROM status s LEFT JOIN device_paths p USING (id)"""

TELEMETRY_LANDING_SQL = "SELECT DISTINCT seq, topic, recv_ts, value FROM wire_lines"

DEVICE_HEALTH_STREAM_SQL = DEVICE_HEALTH_SQL
HEALTH_SNAPSHOT_SQL = DEVICE_HEALTH_SQL
STREAM_READINGS_SQL = LATEST_READINGS_SQL
STREAM_LOOKUP_SQL = DEVICE_LOOKUP_SQL
STREAM_QUARANTINE_SQL = READING_REJECTS_SQL
