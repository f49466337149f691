"""Reference SQL for the jobs on the measuring process."""

_DELIVERIES = """
WITH points AS (
  SELECT DISTINCT ON (panel_id, ingested_at, pos) panel_id, ingested_at, measured_at, pos,
         CASE WHEN isnan(lum) THEN NULL ELSE lum END AS lum,
         4 * x / nullif(-2 * x + 12 * y + 3, 0) AS u, 9 * y / nullif(-2 * x + 12 * y + 3, 0) AS v
  FROM (SELECT *, CASE WHEN isnan(cie_x) THEN NULL ELSE cie_x END AS x, CASE WHEN isnan(cie_y) THEN NULL ELSE cie_y END AS y FROM readings)
), deliveries AS (
  SELECT panel_id, ingested_at, max(measured_at) AS measured_at, count(*) AS n FROM points GROUP BY ALL
), current AS (
  SELECT panel_id, arg_max(ingested_at, (measured_at, ingested_at)) AS ingested_at FROM deliveries GROUP BY ALL
)"""

COARSER_GRID_ERROR_SQL = _DELIVERIES + """, complete AS (
  SELECT panel_id, ingested_at FROM current JOIN deliveries USING (panel_id, ingested_at) WHERE n >= 135
), steps AS (
  SELECT unnest([1, 2, 4, 8]) AS col_step, s.row_step FROM (SELECT unnest([1, 2, 7, 14]) AS row_step) s
), kept AS (
  SELECT s.*, p.* FROM steps s, points p JOIN complete USING (panel_id, ingested_at)
  WHERE pos < 135 AND pos % 9 % col_step = 0 AND pos // 9 % row_step = 0
), results AS (
  SELECT col_step, row_step, panel_id, avg(lum) AS avg_lum, CASE WHEN max(lum) = 0 THEN 0 ELSE min(lum) / max(lum) * 100 END AS uniformity_pct
  FROM kept GROUP BY ALL
), colours AS (
  SELECT a.col_step, a.row_step, a.panel_id, sqrt(max((a.u - b.u) ** 2 + (a.v - b.v) ** 2)) AS color_uniformity
  FROM kept a JOIN kept b USING (col_step, row_step, panel_id) GROUP BY ALL
), long AS (
  UNPIVOT (SELECT * FROM results JOIN colours USING (col_step, row_step, panel_id)) ON avg_lum, uniformity_pct, color_uniformity INTO NAME metric VALUE value
), errors AS (
  SELECT l.col_step, l.row_step, l.metric, abs(l.value - f.value) AS error
  FROM long l JOIN long f USING (panel_id, metric) WHERE f.col_step * f.row_step = 1
)
SELECT col_step::INT AS col_step, row_step::INT AS row_step, metric,
       (len(range(0, 9, col_step)) * len(range(0, 15, row_step)))::BIGINT AS n_points,
       count(error) AS n_panels, avg(error) AS mean_error, max(error) AS max_error
FROM steps CROSS JOIN (SELECT unnest(['avg_lum', 'uniformity_pct', 'color_uniformity']) AS metric)
LEFT JOIN errors USING (col_step, row_step, metric) WHERE col_step * row_step > 1 GROUP BY ALL
"""

MEASUREMENT_REPEATABILITY_SQL = _DELIVERIES + """, repeats AS (
  SELECT d.panel_id, max(d.ingested_at) AS ingested_at
  FROM deliveries d JOIN current c ON c.panel_id = d.panel_id JOIN deliveries cd ON cd.panel_id = c.panel_id AND cd.ingested_at = c.ingested_at
  WHERE d.n = cd.n GROUP BY d.panel_id, d.measured_at
), colours AS (
  SELECT a.panel_id, a.ingested_at, sqrt(max((a.u - b.u) ** 2 + (a.v - b.v) ** 2)) AS color_uniformity
  FROM points a JOIN points b USING (panel_id, ingested_at) JOIN repeats USING (panel_id, ingested_at) GROUP BY ALL
), results AS (
  SELECT panel_id, ingested_at, avg(lum) AS avg_lum, CASE WHEN max(lum) = 0 THEN 0 ELSE min(lum) / max(lum) * 100 END AS uniformity_pct
  FROM points JOIN repeats USING (panel_id, ingested_at) GROUP BY ALL
), long AS (
  UNPIVOT (SELECT * FROM results LEFT JOIN colours USING (panel_id, ingested_at)) ON avg_lum, uniformity_pct, color_uniformity INTO NAME metric VALUE value
), panels AS (
  SELECT metric, panel_id, count(*) AS n, var_pop(value) * count(*) AS squares FROM long GROUP BY ALL HAVING count(*) > 1
), scatter AS (
  SELECT metric, count(*) AS n_panels, sum(n)::BIGINT AS n_values, sqrt(sum(squares) / (sum(n) - count(*))) AS repeat_sd FROM panels GROUP BY ALL
), fleet AS (
  SELECT metric, stddev_samp(value) AS fleet_sd FROM long JOIN current USING (panel_id, ingested_at) GROUP BY ALL
)
SELECT metric, coalesce(n_panels, 0) AS n_panels, coalesce(n_values, 0) AS n_values, repeat_sd, fleet_sd, 100 * repeat_sd ** 2 / nullif(fleet_sd, 0) ** 2 AS noise_pct
FROM (SELECT unnest(['avg_lum', 'uniformity_pct', 'color_uniformity']) AS metric) LEFT JOIN scatter USING (metric) LEFT JOIN fleet USING (metric)
"""

REPEATING_DEFECTS_SQL = _DELIVERIES + """, panels AS (
  SELECT p.panel_id, any_value(p.measured_at) AS measured_at, avg(lum) AS avg_lum,
         CASE WHEN contains(p.panel_id, '/') THEN regexp_replace(p.panel_id, '/[^/]*$', '') ELSE '' END AS folder
  FROM points p JOIN current USING (panel_id, ingested_at) GROUP BY p.panel_id HAVING count(*) >= 135
), cells AS (
  SELECT folder, pos, panels.panel_id, panels.measured_at, lum < 0.9 * avg_lum AS dark
  FROM points JOIN current USING (panel_id, ingested_at) JOIN panels USING (panel_id) WHERE pos < 135 AND lum IS NOT NULL
), runs AS (
  SELECT *, count(*) FILTER (NOT dark) OVER (PARTITION BY folder, pos ORDER BY measured_at, panel_id) AS run FROM cells
)
SELECT folder, pos, arg_min(panel_id, (measured_at, panel_id)) AS first_panel_id, arg_max(panel_id, (measured_at, panel_id)) AS last_panel_id,
       min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at, count(*) AS n_panels
FROM runs WHERE dark GROUP BY folder, pos, run HAVING count(*) >= 3
"""
