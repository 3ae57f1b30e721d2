"""Reference SQL (DuckDB) for the topology jobs, used by the tests."""

from plantwatch.plans.base_sql import with_base

CLEAN_LIST = "row_no, id, device_type, gnis_id, latitude, longitude, house_id, node_number, upstream_device_id"

UNIQUE_DEVICES_SQL = with_base() + f"SELECT {CLEAN_LIST} FROM clean_devices"

DEVICE_PATHS_SQL = with_base() + "SELECT id, node_path, depth, in_cycle FROM device_paths"

HOUSEHOLD_DEVICES_SQL = with_base() + f"SELECT {CLEAN_LIST} FROM clean_devices WHERE house_id IS NOT NULL"

HOUSEHOLD_PATHS_SQL = with_base(
    """
tokens AS (
  SELECT h.id, string_agg(u.anc || '_' || COALESCE(d.device_type, ''), '|' ORDER BY u.pos) AS path
  FROM homes h, UNNEST(h.node_path) WITH ORDINALITY AS u(anc, pos)
  JOIN clean_devices d ON d.id = u.anc
  WHERE h.node_path IS NOT NULL
  GROUP BY h.id
)"""
) + """
SELECT h.id, h.house_id, h.gnis_id, h.latitude, h.longitude, h.node_number,
       CASE WHEN h.in_cycle THEN NULL ELSE COALESCE(t.path, '') END AS path
FROM homes h LEFT JOIN tokens t USING (id)"""

DEVICE_TYPE_COUNTS_SQL = with_base() + (
    "SELECT device_type, CAST(count(*) AS BIGINT) AS devices FROM clean_devices GROUP BY device_type"
)

TOPOLOGY_ISSUES_SQL = with_base(
    """
file_rows AS (SELECT id, count(*) AS n FROM clean_rows GROUP BY id),
issue_rows AS (
  SELECT d.id, 'repeated_id' AS issue FROM clean_devices d JOIN file_rows f USING (id) WHERE f.n > 1
  UNION ALL
  SELECT d.id, 'missing_parent' FROM clean_devices d
  WHERE d.upstream_device_id IS NOT NULL AND d.upstream_device_id NOT IN (SELECT id FROM clean_devices)
  UNION ALL
  SELECT id, 'cycle' FROM device_paths WHERE in_cycle
)"""
) + """
SELECT i.id, i.issue, CAST(f.n AS BIGINT) AS rows, d.upstream_device_id AS parent
FROM issue_rows i JOIN clean_devices d USING (id) JOIN file_rows f USING (id)"""

SUBTREE_SIZES_SQL = with_base(
    """
below AS (
  SELECT c.ancestor AS id, count(*) AS descendants, count(d.house_id) AS households, max(c.hop) AS max_hop
  FROM closure c JOIN clean_devices d ON d.id = c.id GROUP BY c.ancestor
)"""
) + """
SELECT p.id, CAST(COALESCE(b.descendants, 0) AS BIGINT) AS descendants,
       CAST(COALESCE(b.households, 0) AS BIGINT) AS households, CAST(b.max_hop AS INTEGER) AS max_hop
FROM device_paths p LEFT JOIN below b USING (id) WHERE NOT p.in_cycle"""
