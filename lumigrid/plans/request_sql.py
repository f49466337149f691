"""Reference SQL (DuckDB dialect) for the request jobs' selection and gating."""

from lumigrid.plans.panel_sql import CURRENT_POINTS_CTE

SELECT_PANELS_SQL = """
WITH panels AS (SELECT DISTINCT panel_id FROM readings),
listed AS (
  SELECT DISTINCT request_id, unnest(panel_ids) AS panel_id FROM analysis_requests WHERE panel_ids IS NOT NULL
)
SELECT l.request_id, l.panel_id FROM listed l JOIN panels p USING (panel_id)
UNION ALL
SELECT r.request_id, p.panel_id FROM analysis_requests r CROSS JOIN panels p WHERE r.panel_ids IS NULL
"""

# Per request grid: the profile checks of the readings, on that grid.
REQUEST_BATCH_STATUS_SQL = CURRENT_POINTS_CTE + """
, panels AS (SELECT DISTINCT panel_id FROM readings),
sel AS (
  SELECT DISTINCT request_id, unnest(panel_ids) AS panel_id FROM analysis_requests WHERE panel_ids IS NOT NULL
  UNION
  SELECT r.request_id, p.panel_id FROM analysis_requests r CROSS JOIN panels p WHERE r.panel_ids IS NULL
),
sel_ok AS (SELECT s.* FROM sel s JOIN panels USING (panel_id)),
req AS (
  SELECT request_id, grid_cols AS gc, grid_rows AS gr,
         coalesce(grid_cols >= 1 AND grid_rows >= 1, false) AS grid_ok
  FROM analysis_requests
),
gp AS (SELECT DISTINCT r.gc, r.gr, s.panel_id FROM sel_ok s JOIN req r USING (request_id) WHERE r.grid_ok),
n AS (SELECT panel_id, count(*) AS n FROM cur GROUP BY panel_id),
g AS (
  SELECT gp.gc, gp.gr, c.*, c.pos // gp.gc AS ri, c.pos % gp.gc AS ci,
         CASE WHEN n.n > (gp.gr // 2) * gp.gc + gp.gc // 2 THEN (gp.gr // 2) * gp.gc + gp.gc // 2 ELSE 0 END AS rp
  FROM gp JOIN cur c USING (panel_id) JOIN n USING (panel_id)
),
gu AS (
  SELECT *,
         CASE WHEN -2 * cie_x + 12 * cie_y + 3 <> 0 THEN 4 * cie_x / (-2 * cie_x + 12 * cie_y + 3) END AS u,
         CASE WHEN -2 * cie_x + 12 * cie_y + 3 <> 0 THEN 9 * cie_y / (-2 * cie_x + 12 * cie_y + 3) END AS v
  FROM g
),
refs AS (SELECT gc, gr, panel_id, u AS ur, v AS vr FROM gu WHERE pos = rp),
gd AS (
  SELECT gu.*, sqrt((u - ur) * (u - ur) + (v - vr) * (v - vr)) AS duv,
         coalesce(-2 * cie_x + 12 * cie_y + 3 = 0 AND cie_x <> 0 AND cie_y <> 0 AND ur IS NOT NULL, false) AS inf
  FROM gu LEFT JOIN refs USING (gc, gr, panel_id)
),
rk AS (SELECT gc, gr, panel_id, ri, avg(name) t, avg(lum) l, avg(duv) d, bool_or(inf) i FROM gd GROUP BY ALL),
ck AS (SELECT gc, gr, panel_id, ci, avg(lum) l, avg(duv) d, bool_or(inf) i FROM gd GROUP BY ALL),
rf AS (
  SELECT gc, gr, panel_id, count(*) nr,
         bool_or(t IS NULL OR isinf(t) OR l IS NULL OR isinf(l) OR d IS NULL OR isinf(d) OR i) bad
  FROM rk GROUP BY ALL
),
cf AS (SELECT gc, gr, panel_id, count(*) nc, bool_or(l IS NULL OR isinf(l) OR d IS NULL OR isinf(d) OR i) bad FROM ck GROUP BY ALL),
oflag AS (
  SELECT gc, gr, panel_id, bool_or(tn IS NOT NULL AND NOT (tn > t)) uns
  FROM (SELECT *, lead(t) OVER (PARTITION BY gc, gr, panel_id ORDER BY ri) tn FROM rk) GROUP BY ALL
),
failing AS (
  SELECT rf.gc, rf.gr, rf.panel_id FROM rf JOIN cf USING (gc, gr, panel_id) JOIN oflag USING (gc, gr, panel_id)
  WHERE (rf.nr > 1 AND rf.bad) OR (cf.nc > 1 AND cf.bad) OR (rf.nr > 1 AND oflag.uns)
),
counts AS (
  SELECT r.request_id, count(s.panel_id) AS n_selected,
         count(f.panel_id) AS n_failed_raw
  FROM req r LEFT JOIN sel_ok s USING (request_id)
  LEFT JOIN failing f ON f.gc = r.gc AND f.gr = r.gr AND f.panel_id = s.panel_id AND r.grid_ok
  GROUP BY r.request_id
)
SELECT r.request_id, r.grid_ok, c.n_selected,
       CASE WHEN r.grid_ok THEN c.n_selected - c.n_failed_raw END AS n_loaded,
       CASE WHEN r.grid_ok THEN c.n_failed_raw END AS n_failed,
       r.grid_ok AND c.n_selected - c.n_failed_raw >= 1 AND c.n_failed_raw = 0 AS ok
FROM req r JOIN counts c USING (request_id)
"""
