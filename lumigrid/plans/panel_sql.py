"""Reference SQL (DuckDB dialect) stating what the per-panel jobs return.

Each constant is a self-contained query over tables registered under their own
names (``readings``). Tests run it beside the Spark job and compare the rows.
The SQL computes everything directly (a self-join for colour uniformity, window
ranks for the vertical order) and serves as an independent statement of the
result, not as an execution plan.
"""

# Current points: latest measurement per panel, each position once, NaN as null.
CURRENT_POINTS_CTE = """
WITH r AS (
  SELECT panel_id, pos,
         CASE WHEN isnan(name) THEN NULL ELSE name END AS name,
         CASE WHEN isnan(lum) THEN NULL ELSE lum END AS lum,
         CASE WHEN isnan(cie_x) THEN NULL ELSE cie_x END AS cie_x,
         CASE WHEN isnan(cie_y) THEN NULL ELSE cie_y END AS cie_y,
         measured_at, ingested_at, extra
  FROM readings
),
d AS (
  SELECT panel_id, ingested_at, max(measured_at) AS measured_at FROM r GROUP BY panel_id, ingested_at
),
c AS (
  SELECT panel_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY measured_at DESC, ingested_at DESC) AS rn FROM d
  ) WHERE rn = 1
),
cur AS (
  SELECT DISTINCT ON (r.panel_id, r.pos) r.* FROM r JOIN c USING (panel_id, ingested_at)
),
uv AS (
  SELECT *,
         CASE WHEN -2 * cie_x + 12 * cie_y + 3 <> 0 THEN 4 * cie_x / (-2 * cie_x + 12 * cie_y + 3) END AS u_prime,
         CASE WHEN -2 * cie_x + 12 * cie_y + 3 <> 0 THEN 9 * cie_y / (-2 * cie_x + 12 * cie_y + 3) END AS v_prime,
         pos // 9 AS row_idx, pos % 9 AS col_idx
  FROM cur
),
cnt AS (SELECT panel_id, count(*) AS n_points FROM cur GROUP BY panel_id),
ref AS (
  SELECT cnt.panel_id, cnt.n_points, CASE WHEN cnt.n_points > 67 THEN 67 ELSE 0 END AS ref_pos,
         uv.name AS ref_name, uv.u_prime AS u_ref, uv.v_prime AS v_ref
  FROM cnt LEFT JOIN uv ON uv.panel_id = cnt.panel_id AND uv.pos = CASE WHEN cnt.n_points > 67 THEN 67 ELSE 0 END
),
duv AS (
  SELECT uv.*, sqrt((uv.u_prime - ref.u_ref) * (uv.u_prime - ref.u_ref) + (uv.v_prime - ref.v_ref) * (uv.v_prime - ref.v_ref)) AS duv,
         coalesce(-2 * uv.cie_x + 12 * uv.cie_y + 3 = 0 AND uv.cie_x <> 0 AND uv.cie_y <> 0 AND ref.u_ref IS NOT NULL, false) AS duv_infinite,
         ref.n_points
  FROM uv JOIN ref USING (panel_id)
),
vo AS (
  SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY col_idx, row_idx) - 1 AS v_pos FROM duv
),
pairs AS (
  SELECT a.panel_id,
         sqrt(max((a.u_prime - b.u_prime) * (a.u_prime - b.u_prime) + (a.v_prime - b.v_prime) * (a.v_prime - b.v_prime))) AS color_uniformity
  FROM uv a JOIN uv b ON a.panel_id = b.panel_id AND a.pos <= b.pos
  WHERE a.u_prime IS NOT NULL AND a.v_prime IS NOT NULL AND b.u_prime IS NOT NULL AND b.v_prime IS NOT NULL
  GROUP BY a.panel_id
),
lum_stats AS (
  SELECT panel_id, avg(lum::DECIMAL(38, 12))::DOUBLE AS avg_lum, max(lum) AS max_lum, min(lum) AS min_lum, max(lum) - min(lum) AS range_lum,
         CASE WHEN max(lum) = 0 THEN 0.0 ELSE min(lum) / max(lum) * 100 END AS uniformity_pct
  FROM cur GROUP BY panel_id
),
duv_stats AS (
  SELECT panel_id, avg(duv) AS avg_duv, max(duv) AS max_duv, min(duv) AS min_duv, max(duv) - min(duv) AS range_duv
  FROM duv GROUP BY panel_id
),
summary AS (
  SELECT cnt.panel_id, cnt.n_points, l.avg_lum, l.max_lum, l.min_lum, l.uniformity_pct, s.avg_duv, s.max_duv,
         p.color_uniformity, cnt.n_points >= 135 AS is_complete
  FROM cnt LEFT JOIN lum_stats l USING (panel_id) LEFT JOIN duv_stats s USING (panel_id) LEFT JOIN pairs p USING (panel_id)
)
"""

CURRENT_POINTS_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, pos, name, lum, cie_x, cie_y, measured_at, ingested_at, extra FROM cur
"""

CHROMATICITY_UV_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, pos, cie_x, cie_y, u_prime, v_prime FROM uv
"""

GRID_COORDINATES_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, pos, row_idx, col_idx FROM uv
"""

REFERENCE_POINT_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, ref_pos, ref_name, u_ref, v_ref FROM ref
"""

DELTA_UV_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, pos, u_prime, v_prime, duv FROM duv
"""

GRID_COVERAGE_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, n_points, 135 AS n_required, n_points >= 135 AS is_complete FROM cnt
"""

LUMINANCE_STATS_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, avg_lum, max_lum, min_lum, range_lum, uniformity_pct FROM lum_stats
"""

DELTA_UV_STATS_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, avg_duv, max_duv, min_duv, range_duv FROM duv_stats
"""

COLOR_UNIFORMITY_SQL = CURRENT_POINTS_CTE + """
SELECT cnt.panel_id, pairs.color_uniformity FROM cnt LEFT JOIN pairs USING (panel_id)
"""

PANEL_UNIFORMITY_SUMMARY_SQL = CURRENT_POINTS_CTE + """
SELECT * FROM summary
"""

ROW_AVERAGES_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, pos, row_idx,
       avg(lum) OVER (PARTITION BY panel_id, row_idx) AS row_avg_lum,
       avg(duv) OVER (PARTITION BY panel_id, row_idx) AS row_avg_duv
FROM duv
"""

COLUMN_AVERAGES_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, pos, col_idx,
       avg(lum) OVER (PARTITION BY panel_id, col_idx) AS col_avg_lum,
       avg(duv) OVER (PARTITION BY panel_id, col_idx) AS col_avg_duv
FROM duv
"""

VERTICAL_ORDER_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, pos, row_idx, col_idx, v_pos FROM vo
"""

ROW_PROFILE_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, row_idx, avg(name) AS t, avg(lum) AS lum, avg(duv) AS duv FROM duv GROUP BY panel_id, row_idx
"""

COLUMN_PROFILE_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, col_idx, avg(v_pos) AS t, avg(lum) AS lum, avg(duv) AS duv FROM vo GROUP BY panel_id, col_idx
"""

ENRICHED_POINTS_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, pos, name, lum, cie_x, cie_y, u_prime, v_prime, duv, row_idx, col_idx, v_pos,
       avg(lum) OVER (PARTITION BY panel_id, row_idx) AS row_avg_lum,
       avg(duv) OVER (PARTITION BY panel_id, row_idx) AS row_avg_duv,
       avg(lum) OVER (PARTITION BY panel_id, col_idx) AS col_avg_lum,
       avg(duv) OVER (PARTITION BY panel_id, col_idx) AS col_avg_duv
FROM vo
"""

PREVIEW_SQL = CURRENT_POINTS_CTE + """
SELECT * FROM (
  SELECT panel_id, pos, name, lum, cie_x, cie_y, extra, u_prime, v_prime, duv, row_idx, col_idx,
         avg(lum) OVER (PARTITION BY panel_id, row_idx) AS row_avg_lum,
         avg(duv) OVER (PARTITION BY panel_id, row_idx) AS row_avg_duv
  FROM duv
) WHERE pos < 5
"""

LUMINANCE_REPORT_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id,
       coalesce(printf('%.2f', avg_lum), 'nan') AS average,
       coalesce(printf('%.2f', max_lum), 'nan') AS max,
       coalesce(printf('%.2f', min_lum), 'nan') AS min,
       coalesce(printf('%.2f', range_lum), 'nan') AS delta,
       coalesce(printf('%.2f', uniformity_pct), 'nan') || '%' AS uniformity
FROM lum_stats
"""

COLOR_REPORT_SQL = CURRENT_POINTS_CTE + """
SELECT s.panel_id,
       coalesce(printf('%.4f', avg_duv), 'nan') AS average,
       coalesce(printf('%.4f', max_duv), 'nan') AS max,
       coalesce(printf('%.4f', min_duv), 'nan') AS min,
       coalesce(printf('%.4f', range_duv), 'nan') AS delta,
       coalesce(printf('%.4f', p.color_uniformity), 'nan') AS color_uniformity
FROM duv_stats s LEFT JOIN pairs p USING (panel_id)
"""

# Profile checks: row knots (mean name, lum, duv) and column knots (mean lum, duv).
PROFILE_ERRORS_CTE = """,
row_knots AS (
  SELECT panel_id, row_idx, avg(name) AS t, avg(lum) AS lum, avg(duv) AS duv, bool_or(duv_infinite) AS inf
  FROM duv GROUP BY panel_id, row_idx
),
col_knots AS (
  SELECT panel_id, col_idx, avg(lum) AS lum, avg(duv) AS duv, bool_or(duv_infinite) AS inf
  FROM duv GROUP BY panel_id, col_idx
),
row_flags AS (
  SELECT panel_id, count(*) AS n_rows,
         bool_or(t IS NULL OR isinf(t) OR isnan(t) OR lum IS NULL OR isinf(lum) OR isnan(lum)
                 OR duv IS NULL OR isinf(duv) OR isnan(duv) OR inf) AS bad
  FROM row_knots GROUP BY panel_id
),
col_flags AS (
  SELECT panel_id, count(*) AS n_cols,
         bool_or(lum IS NULL OR isinf(lum) OR isnan(lum) OR duv IS NULL OR isinf(duv) OR isnan(duv) OR inf) AS bad
  FROM col_knots GROUP BY panel_id
),
order_flags AS (
  SELECT panel_id, bool_or(t_next IS NOT NULL AND NOT (t_next > t)) AS unsorted
  FROM (SELECT panel_id, t, lead(t) OVER (PARTITION BY panel_id ORDER BY row_idx) AS t_next FROM row_knots)
  GROUP BY panel_id
),
profile_errors AS (
  SELECT * FROM (
    SELECT r.panel_id,
           CASE WHEN (r.n_rows > 1 AND r.bad) OR (c.n_cols > 1 AND c.bad) THEN 'non_finite_profile'
                WHEN r.n_rows > 1 AND o.unsorted THEN 'unsorted_knots' END AS error
    FROM row_flags r JOIN col_flags c USING (panel_id) JOIN order_flags o USING (panel_id)
  ) WHERE error IS NOT NULL
)
"""

READINGS_PANEL_ERRORS_SQL = CURRENT_POINTS_CTE + PROFILE_ERRORS_CTE + """
SELECT panel_id, error FROM profile_errors
"""

LUMINANCE_HEATMAP_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, CAST(col_idx + 1 AS INTEGER) AS grid_x, CAST(row_idx + 1 AS INTEGER) AS grid_y,
       lum AS value, round_even(lum * 10, 0) / 10 AS label
FROM duv WHERE n_points >= 135 AND pos < 135
"""

DUV_HEATMAP_SQL = CURRENT_POINTS_CTE + """
SELECT panel_id, CAST(col_idx + 1 AS INTEGER) AS grid_x, CAST(row_idx + 1 AS INTEGER) AS grid_y,
       duv AS value, round_even(duv * 10000, 0) / 10000 AS label
FROM duv WHERE n_points >= 135 AND pos < 135
"""

POSITION_SAMPLE_SQL = CURRENT_POINTS_CTE + """
SELECT s.panel_id, CAST(s.i AS INTEGER) AS sample_idx, s.v_pos, vo.name
FROM (
  SELECT panel_id, i, (i * (n_points - 1)) // greatest(least(20, n_points) - 1, 1) AS v_pos
  FROM cnt, range(0, 20) r(i) WHERE i < least(20, n_points)
) s LEFT JOIN vo ON vo.panel_id = s.panel_id AND vo.v_pos = s.v_pos
"""

DAILY_UNIFORMITY_SUMMARY_SQL = CURRENT_POINTS_CTE + """
, day_of AS (SELECT panel_id, CAST(max(measured_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM cur GROUP BY panel_id)
SELECT d.day, count(*) AS n_panels, count(*) FILTER (WHERE s.is_complete) AS n_complete,
       avg(s.uniformity_pct) AS avg_uniformity_pct, min(s.uniformity_pct) AS min_uniformity_pct,
       avg(s.color_uniformity) AS avg_color_uniformity, max(s.color_uniformity) AS max_color_uniformity
FROM summary s JOIN day_of d USING (panel_id) GROUP BY d.day
"""

LOWEST_LUMINANCE_UNIFORMITY_TOP_K_SQL = CURRENT_POINTS_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY uniformity_pct, panel_id) AS INTEGER) AS rank, panel_id, uniformity_pct, avg_lum
  FROM summary WHERE uniformity_pct IS NOT NULL
) WHERE rank <= 100
"""

WORST_COLOR_UNIFORMITY_TOP_K_SQL = CURRENT_POINTS_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY color_uniformity DESC, panel_id) AS INTEGER) AS rank, panel_id, color_uniformity
  FROM summary WHERE color_uniformity IS NOT NULL
) WHERE rank <= 100
"""

UNIFORMITY_HISTOGRAM_SQL = CURRENT_POINTS_CTE + """
SELECT 5 * floor(uniformity_pct / 5) AS bin_lo, count(*) AS n_panels,
       count(*) / (SELECT count(*) FROM summary WHERE uniformity_pct IS NOT NULL) AS share
FROM summary WHERE uniformity_pct IS NOT NULL GROUP BY 1
"""

UNIFORMITY_OUTLIERS_SQL = CURRENT_POINTS_CTE + """
, med AS (SELECT median(uniformity_pct) AS m FROM summary WHERE uniformity_pct IS NOT NULL),
mad AS (SELECT median(abs(uniformity_pct - (SELECT m FROM med))) AS d FROM summary WHERE uniformity_pct IS NOT NULL)
SELECT panel_id, uniformity_pct, (SELECT m FROM med) AS median_pct, (SELECT d FROM mad) AS mad_pct,
       (uniformity_pct - (SELECT m FROM med)) / (SELECT d FROM mad) AS robust_z
FROM summary
WHERE uniformity_pct IS NOT NULL AND (SELECT d FROM mad) <> 0
  AND (uniformity_pct - (SELECT m FROM med)) / (SELECT d FROM mad) < -3
"""

# Complete panels' first 135 cells with lum relative to the panel's mean luminance.
RELATIVE_CELLS_CTE = """,
rel AS (
  SELECT d.panel_id, d.pos, d.lum, d.duv,
         CASE WHEN l.avg_lum <> 0 THEN d.lum / l.avg_lum END AS rel_lum
  FROM duv d JOIN lum_stats l USING (panel_id)
  WHERE d.n_points >= 135 AND d.pos < 135
),
fleet AS (
  SELECT pos, count(lum) AS n_panels, avg(lum) AS avg_lum, avg(rel_lum) AS avg_rel_lum, avg(duv) AS avg_duv
  FROM rel GROUP BY pos
)
"""

FLEET_POSITION_PROFILE_SQL = CURRENT_POINTS_CTE + RELATIVE_CELLS_CTE + """
SELECT pos, n_panels, avg_lum, avg_rel_lum, avg_duv FROM fleet
"""

PANEL_DEVIATION_FROM_FLEET_SQL = CURRENT_POINTS_CTE + RELATIVE_CELLS_CTE + """
SELECT r.panel_id, count(r.rel_lum - f.avg_rel_lum) AS n_cells,
       sqrt(avg((r.rel_lum - f.avg_rel_lum) * (r.rel_lum - f.avg_rel_lum))) AS rms_dev,
       max(abs(r.rel_lum - f.avg_rel_lum)) AS max_abs_dev
FROM rel r JOIN fleet f USING (pos) GROUP BY r.panel_id
"""

REMEASUREMENT_CHANGES_SQL = """
WITH r AS (
  SELECT panel_id, pos, CASE WHEN isnan(lum) THEN NULL ELSE lum END AS lum,
         CASE WHEN isnan(cie_x) THEN NULL ELSE cie_x END AS cie_x,
         CASE WHEN isnan(cie_y) THEN NULL ELSE cie_y END AS cie_y, measured_at, ingested_at
  FROM readings
),
d AS (SELECT panel_id, ingested_at, max(measured_at) AS measured_at FROM r GROUP BY panel_id, ingested_at),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY measured_at, ingested_at) AS first_rank,
            row_number() OVER (PARTITION BY panel_id ORDER BY measured_at DESC, ingested_at DESC) AS last_rank,
            count(*) OVER (PARTITION BY panel_id) AS n_deliveries
  FROM d
),
pts AS (
  SELECT DISTINCT ON (r.panel_id, r.ingested_at, r.pos) r.*,
         CASE WHEN -2 * cie_x + 12 * cie_y + 3 <> 0 THEN 4 * cie_x / (-2 * cie_x + 12 * cie_y + 3) END AS u,
         CASE WHEN -2 * cie_x + 12 * cie_y + 3 <> 0 THEN 9 * cie_y / (-2 * cie_x + 12 * cie_y + 3) END AS v
  FROM r JOIN ranked k USING (panel_id, ingested_at) WHERE k.n_deliveries >= 2 AND (k.first_rank = 1 OR k.last_rank = 1)
),
lum AS (
  SELECT panel_id, ingested_at, CASE WHEN max(lum) = 0 THEN 0.0 ELSE min(lum) / max(lum) * 100 END AS uniformity_pct
  FROM pts GROUP BY ALL
),
cu AS (
  SELECT a.panel_id, a.ingested_at, sqrt(max((a.u - b.u) * (a.u - b.u) + (a.v - b.v) * (a.v - b.v))) AS color_uniformity
  FROM pts a JOIN pts b ON a.panel_id = b.panel_id AND a.ingested_at = b.ingested_at AND a.pos <= b.pos
  WHERE a.u IS NOT NULL AND a.v IS NOT NULL AND b.u IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL
),
per AS (
  SELECT k.panel_id, k.n_deliveries, k.measured_at, k.first_rank, k.last_rank, l.uniformity_pct, c.color_uniformity
  FROM ranked k LEFT JOIN lum l USING (panel_id, ingested_at) LEFT JOIN cu c USING (panel_id, ingested_at)
  WHERE k.n_deliveries >= 2 AND (k.first_rank = 1 OR k.last_rank = 1)
)
SELECT panel_id, max(n_deliveries) AS n_deliveries,
       max(measured_at) FILTER (WHERE first_rank = 1) AS first_measured_at,
       max(measured_at) FILTER (WHERE last_rank = 1) AS current_measured_at,
       max(uniformity_pct) FILTER (WHERE first_rank = 1) AS first_uniformity_pct,
       max(uniformity_pct) FILTER (WHERE last_rank = 1) AS current_uniformity_pct,
       max(color_uniformity) FILTER (WHERE first_rank = 1) AS first_color_uniformity,
       max(color_uniformity) FILTER (WHERE last_rank = 1) AS current_color_uniformity
FROM per GROUP BY panel_id
"""

READING_QUALITY_AUDIT_SQL = """
WITH g AS (
  SELECT panel_id, ingested_at, pos, count(*) AS copies, max(measured_at) AS measured_at,
         any_value(lum) AS lum, any_value(cie_x) AS cie_x, any_value(cie_y) AS cie_y
  FROM readings GROUP BY ALL
),
d AS (
  SELECT panel_id, ingested_at, sum(copies) AS n_rows, count(*) AS n_distinct, max(measured_at) AS measured_at,
         count(*) FILTER (WHERE lum IS NULL) AS n_null_lum,
         count(*) FILTER (WHERE isnan(lum)) AS n_nan_lum,
         count(*) FILTER (WHERE cie_x IS NULL OR isnan(cie_x) OR cie_y IS NULL OR isnan(cie_y)) AS n_null_xy
  FROM g GROUP BY ALL
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY measured_at DESC, ingested_at DESC) AS rk,
         sum(n_rows) OVER (PARTITION BY panel_id) AS all_rows,
         sum(n_distinct) OVER (PARTITION BY panel_id) AS all_distinct,
         count(*) OVER (PARTITION BY panel_id) AS n_deliveries,
         max(ingested_at) OVER (PARTITION BY panel_id) AS last_arrival
  FROM d
)
SELECT panel_id, CAST(all_rows AS BIGINT) AS n_rows, CAST(all_rows - all_distinct AS BIGINT) AS n_repeated, n_deliveries,
       n_distinct AS n_points, n_null_lum, n_nan_lum, n_null_xy,
       ingested_at > measured_at + INTERVAL 24 HOURS AS late, last_arrival > ingested_at AS stale_arrival
FROM k WHERE rk = 1
"""

REPLACEMENT_PANELS_SQL = CURRENT_POINTS_CTE + """
, panels AS (
  SELECT panel_id, l.avg_lum, avg(u_prime::DECIMAL(38, 18))::DOUBLE AS u, avg(v_prime::DECIMAL(38, 18))::DOUBLE AS v
  FROM uv JOIN lum_stats l USING (panel_id) GROUP BY panel_id, l.avg_lum HAVING l.avg_lum > 0 AND count(u_prime) > 0
), matches AS (
  SELECT a.panel_id, b.panel_id AS match_id, sqrt((a.u - b.u) * (a.u - b.u) + (a.v - b.v) * (a.v - b.v)) AS color_distance,
         100 * (b.avg_lum - a.avg_lum) / a.avg_lum AS lum_diff_pct
  FROM panels a JOIN panels b ON a.panel_id <> b.panel_id AND 100 * abs(a.avg_lum - b.avg_lum) <= 2 * a.avg_lum
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY color_distance, match_id)::INTEGER AS rank FROM matches
)
SELECT panel_id, rank, match_id, color_distance, lum_diff_pct FROM ranked WHERE rank <= 5
"""
