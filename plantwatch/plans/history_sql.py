"""DuckDB SQL for the jobs over the plant's history, as tests of them."""

from __future__ import annotations

from plantwatch.plans.base_sql import _clean, with_base

DEVICE_RED_PERIODS_SQL = with_base(
    """
stepped AS (
  SELECT seq, recv_ts, hse_id, mer_flag, lag(mer_flag) OVER (PARTITION BY hse_id, equip_addr ORDER BY seq) AS prev
  FROM readings WHERE hse_id IN (SELECT house_id FROM homes)
)""",
    """
reached AS (
  SELECT h.id, 0 AS level, h.house_id FROM homes h
  UNION ALL SELECT node_path[1], 1, house_id FROM homes WHERE len(node_path) >= 1
  UNION ALL SELECT node_path[2], 2, house_id FROM homes WHERE len(node_path) >= 2
)""",
    """
moved AS (
  SELECT r.id, r.level, s.seq, any_value(s.recv_ts) AS recv_ts,
         sum(CASE WHEN prev IS NULL THEN 1 ELSE 0 END) AS more, sum(mer_flag - COALESCE(prev, 0)) AS more_red
  FROM stepped s JOIN reached r ON r.house_id = s.hse_id GROUP BY r.id, r.level, s.seq
)""",
    """
summed AS (
  SELECT *, sum(more) OVER w AS total, sum(more_red) OVER w AS red FROM moved WINDOW w AS (PARTITION BY id, level ORDER BY seq)
)""",
    """
voted AS (
  SELECT *, CASE WHEN CAST(red AS DOUBLE) / CAST(total AS DOUBLE) >= 0.5 THEN 1 ELSE 0 END AS flag FROM summed
)""",
    """
numbered AS (
  SELECT *, sum(1 - flag) OVER (PARTITION BY id, level ORDER BY seq) AS healthy_before,
         lead(seq) OVER (PARTITION BY id, level ORDER BY seq) AS next_seq,
         lead(recv_ts) OVER (PARTITION BY id, level ORDER BY seq) AS next_ts
  FROM voted
)""",
) + """
SELECT id, CAST(level AS INTEGER) AS level, min(seq) AS start_seq, arg_min(recv_ts, seq) AS started,
       CASE WHEN bool_or(next_seq IS NULL) THEN NULL ELSE max(next_seq) END AS end_seq,
       CASE WHEN bool_or(next_seq IS NULL) THEN NULL ELSE max(next_ts) END AS ended, CAST(max(red) AS BIGINT) AS peak_red
FROM numbered WHERE flag = 1 GROUP BY id, level, healthy_before"""

FAULT_TICKETS_SQL = with_base(
    """
spread AS (
  SELECT id, id AS device, total, red FROM health_base
  UNION ALL SELECT b.id, u.device, b.total, b.red FROM health_base b, UNNEST(b.node_path) AS u(device)
)""",
    """
red_devices AS (
  SELECT device FROM spread GROUP BY device HAVING CAST(sum(red) AS DOUBLE) / CAST(sum(total) AS DOUBLE) >= 0.5
)""",
    """
red_homes AS (
  SELECT h.id, h.house_id, COALESCE(h.node_path, CAST([] AS VARCHAR[])) AS path
  FROM homes h JOIN health x ON x.id = h.id AND x.level = 0 AND x.flag = 1
)""",
    """
climb(home, house_id, path, step) AS (
  SELECT id, house_id, path, 0 FROM red_homes
  UNION ALL
  SELECT home, house_id, path, step + 1 FROM climb
  WHERE step < len(path) AND path[step + 1] IN (SELECT device FROM red_devices)
)""",
    """
origins AS (
  SELECT home, any_value(house_id) AS house_id, CASE WHEN max(step) = 0 THEN home ELSE any_value(path)[max(step)] END AS origin
  FROM climb GROUP BY home
)""",
    """
wired AS (
  SELECT DISTINCT hse_id FROM (SELECT hse_id, arg_max(inhome_wiring_flag, seq) AS w FROM readings GROUP BY hse_id, equip_addr) WHERE w = 1
)""",
) + """
SELECT o.origin AS id, d.device_type, d.latitude, d.longitude, d.node_number,
       count(*) AS red_households, count(*) FILTER (WHERE o.house_id IN (SELECT hse_id FROM wired WHERE hse_id IS NOT NULL)) AS wiring_households
FROM origins o JOIN clean_devices d ON d.id = o.origin GROUP BY ALL"""

_FIELDS = ["device_type", "gnis_id", "house_id", "latitude", "longitude", "node_number", "upstream_device_id"]

RESURVEY_REPORT_SQL = with_base(
    f"""
earlier AS (
  SELECT * FROM (
    SELECT row_no, {_clean('id')}, {_clean('device_type')}, {_clean('gnis_id')}, latitude, longitude, {_clean('house_id')},
           {_clean('node_number')}, {_clean('upstream_device_id')}
    FROM devices
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
)""",
    f"""
compared AS (
  SELECT n.id, n.device_type, o.upstream_device_id AS parent_before, n.upstream_device_id AS parent_after,
         list_filter([{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _FIELDS)}], lambda x: x IS NOT NULL) AS changed
  FROM earlier o JOIN clean_devices n ON n.id IS NOT DISTINCT FROM o.id
)""",
) + """
SELECT c.id, c.device_type, c.changed, c.parent_before, c.parent_after,
       (SELECT count(*) FROM homes h WHERE h.id = c.id OR list_contains(h.node_path, c.id)) AS households
FROM compared c WHERE len(c.changed) > 0"""
