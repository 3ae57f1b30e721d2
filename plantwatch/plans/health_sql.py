"""Reference SQL (DuckDB) for the health jobs, used by the tests."""

from plantwatch.plans.base_sql import health_cte, with_base

_FLAG = "CASE WHEN CAST({r} AS DOUBLE) / CAST({t} AS DOUBLE) >= 0.5 THEN 1 ELSE 0 END"

DEVICE_HEALTH_SQL = with_base() + "SELECT id, level, total, red, flag FROM health"

HOUSEHOLD_HEALTH_SQL = with_base() + "SELECT id, level, total, red, flag FROM health WHERE level = 0"

PARENT_HEALTH_SQL = with_base() + "SELECT id, level, total, red, flag FROM health WHERE level = 1"

GRANDPARENT_HEALTH_SQL = with_base() + "SELECT id, level, total, red, flag FROM health WHERE level = 2"

DEVICE_STATUS_SQL = with_base() + "SELECT id, level, total, red, flag FROM status"

HEALTH_BY_CHILDREN_SQL = with_base(
    """
kids AS (
  SELECT node_path[1] AS parent, node_path[2] AS grandparent,
         """ + _FLAG.format(r="red", t="total") + """ AS child_flag
  FROM health_base
),
lvl1 AS (
  SELECT parent AS id, count(*) AS total, sum(child_flag) AS red FROM kids WHERE parent IS NOT NULL GROUP BY parent
),
lvl1f AS (SELECT id, total, red, """ + _FLAG.format(r="red", t="total") + """ AS flag FROM lvl1),
pairs AS (SELECT DISTINCT grandparent, parent FROM kids WHERE grandparent IS NOT NULL),
lvl2 AS (
  SELECT p.grandparent AS id, count(*) AS total, sum(f.flag) AS red
  FROM pairs p JOIN lvl1f f ON f.id = p.parent GROUP BY p.grandparent
)"""
) + """
SELECT id, level, total, red, flag FROM health WHERE level = 0
UNION ALL SELECT id, 1, CAST(total AS BIGINT), CAST(red AS BIGINT), flag FROM lvl1f
UNION ALL SELECT id, 2, CAST(total AS BIGINT), CAST(red AS BIGINT), """ + _FLAG.format(r="red", t="total") + """ FROM lvl2"""

LEVEL_CONTRIBUTIONS_SQL = with_base() + """
SELECT p.node_path[1] AS parent, h.id AS child, CAST(h.level + 1 AS INTEGER) AS level, h.flag, h.total, h.red
FROM health h JOIN device_paths p USING (id)
WHERE h.level IN (0, 1) AND len(p.node_path) >= 1"""

ALL_LEVEL_HEALTH_SQL = with_base(
    """
home_rows AS (
  SELECT id, node_path, total, red, """ + _FLAG.format(r="red", t="total") + """ AS home_flag FROM health_base
),
spread_all AS (
  SELECT id, total, red, home_flag FROM home_rows
  UNION ALL
  SELECT u.anc, h.total, h.red, h.home_flag FROM home_rows h, UNNEST(h.node_path) AS u(anc)
  WHERE h.node_path IS NOT NULL
)"""
) + """
SELECT id, CAST(count(*) AS BIGINT) AS households, CAST(sum(home_flag) AS BIGINT) AS red_households,
       CAST(sum(total) AS BIGINT) AS total, CAST(sum(red) AS BIGINT) AS red,
       """ + _FLAG.format(r="sum(red)", t="sum(total)") + """ AS flag
FROM spread_all GROUP BY id"""

SEEDED_HEALTH_SQL = with_base(
    """
seed_union AS (
  SELECT hse_id, equip_addr, seq, mer_flag FROM prior_flags
  UNION ALL SELECT hse_id, equip_addr, seq, mer_flag FROM readings
),
seeded_flags AS (
  SELECT hse_id, equip_addr, arg_max(mer_flag, seq) AS mer_flag FROM seed_union GROUP BY hse_id, equip_addr
)""",
    health_cte("seeded_flags", "seeded"),
) + "SELECT id, level, total, red, flag FROM seeded"

EXPIRING_HEALTH_SQL = with_base(
    """
clock AS (SELECT max(recv_ts) - INTERVAL 60 SECOND AS cutoff FROM wire_lines),
live AS (SELECT DISTINCT hse_id FROM readings, clock WHERE recv_ts >= clock.cutoff),
kept_flags AS (
  SELECT f.* FROM latest_flags f WHERE EXISTS (SELECT 1 FROM live l WHERE l.hse_id IS NOT DISTINCT FROM f.hse_id)
)""",
    health_cte("kept_flags", "kept"),
) + "SELECT id, level, total, red, flag FROM kept"

INCREMENTAL_VOTE_SQL = with_base(
    """
known_readings AS (SELECT * FROM readings WHERE hse_id IN (SELECT house_id FROM homes)),
per_modem AS (
  SELECT hse_id, equip_addr, min(seq) AS first_seq, arg_min(mer_flag, seq) AS first_flag,
         arg_max(mer_flag, seq) AS last_flag
  FROM known_readings GROUP BY hse_id, equip_addr
),
per_house AS (
  SELECT hse_id, count(*) AS total, arg_min(first_flag, first_seq) + sum(last_flag - first_flag) AS red
  FROM per_modem GROUP BY hse_id
)"""
) + """
SELECT hse_id, CAST(total AS BIGINT) AS total, CAST(red AS BIGINT) AS red,
       """ + _FLAG.format(r="red", t="total") + """ AS flag
FROM per_house"""

HEALTH_UPDATES_SQL = with_base(
    """
known_readings AS (SELECT * FROM readings WHERE hse_id IN (SELECT house_id FROM homes)),
stepped AS (
  SELECT seq, hse_id, mer_flag,
         lag(mer_flag) OVER (PARTITION BY hse_id, equip_addr ORDER BY seq) AS prev
  FROM known_readings
),
running AS (
  SELECT seq, hse_id,
         sum(CASE WHEN prev IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY hse_id ORDER BY seq) AS total,
         sum(mer_flag - COALESCE(prev, 0)) OVER (PARTITION BY hse_id ORDER BY seq) AS red
  FROM stepped
)"""
) + """
SELECT seq, hse_id, CAST(total AS BIGINT) AS total, CAST(red AS BIGINT) AS red,
       """ + _FLAG.format(r="red", t="total") + """ AS flag
FROM running"""

NODE_HEALTH_SUMMARY_SQL = with_base() + """
SELECT h.node_number, CAST(count(*) AS BIGINT) AS households, CAST(count(x.id) AS BIGINT) AS reporting,
       CAST(count(*) FILTER (WHERE x.flag = 1) AS BIGINT) AS red_households,
       CAST(COALESCE(sum(x.total), 0) AS BIGINT) AS modems, CAST(COALESCE(sum(x.red), 0) AS BIGINT) AS red_modems
FROM homes h LEFT JOIN (SELECT * FROM health WHERE level = 0) x ON x.id = h.id
GROUP BY h.node_number"""

IMPACTED_HOUSEHOLDS_SQL = with_base() + """
SELECT s.id, h.id AS household, h.house_id, CAST(u.hop AS INTEGER) AS hop, x.flag AS household_flag
FROM homes h, UNNEST(h.node_path) WITH ORDINALITY AS u(anc, hop)
JOIN status s ON s.id = u.anc AND s.flag = 1 AND s.level >= 1
LEFT JOIN (SELECT * FROM health WHERE level = 0) x ON x.id = h.id
WHERE h.node_path IS NOT NULL"""

WIRING_FLAG_HOUSEHOLDS_SQL = with_base(
    """
latest_full AS (
  SELECT hse_id, equip_addr, arg_max(inhome_wiring_flag, seq) AS inhome_wiring_flag
  FROM readings GROUP BY hse_id, equip_addr
)"""
) + """
SELECT h.id, h.house_id, CAST(count(*) AS BIGINT) AS modems, CAST(sum(l.inhome_wiring_flag) AS BIGINT) AS wiring_flagged
FROM homes h JOIN latest_full l ON l.hse_id = h.house_id GROUP BY h.id, h.house_id"""

ENRICH_READINGS_SQL = with_base() + """
SELECT r.seq, r.hse_id, r.equip_addr, r.mer_flag, r.inhome_wiring_flag, h.id, h.node_path
FROM readings r JOIN homes h ON h.house_id = r.hse_id"""
