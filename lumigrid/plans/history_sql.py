"""Reference SQL for the jobs on changes over time."""

OUTDATED_REQUEST_RESULTS_SQL = """
WITH deliveries AS (
  SELECT panel_id, ingested_at, max(measured_at) AS measured_at,
         CASE WHEN max(lum) = 0 THEN 0 ELSE min(lum) / max(lum) * 100 END AS uniformity
  FROM (SELECT panel_id, ingested_at, measured_at, CASE WHEN isnan(lum) THEN NULL ELSE lum END AS lum FROM readings)
  GROUP BY ALL
), current AS (
  SELECT panel_id, arg_max(ingested_at, (measured_at, ingested_at)) AS ingested_at FROM deliveries GROUP BY ALL
), selected AS (
  SELECT request_id, requested_at, panel_id FROM analysis_requests, current
  WHERE panel_ids IS NULL OR list_contains(panel_ids, panel_id)
), old AS (
  SELECT request_id, panel_id, arg_max(ingested_at, (measured_at, ingested_at)) AS ingested_at
  FROM selected JOIN deliveries USING (panel_id) WHERE ingested_at <= requested_at GROUP BY ALL
), compared AS (
  SELECT s.request_id, o.ingested_at AS old_at, c.ingested_at AS current_at, od.uniformity AS old_uniformity, cd.uniformity AS current_uniformity
  FROM selected s LEFT JOIN old o USING (request_id, panel_id) JOIN current c ON c.panel_id = s.panel_id
  LEFT JOIN deliveries od ON od.panel_id = s.panel_id AND od.ingested_at = o.ingested_at
  JOIN deliveries cd ON cd.panel_id = s.panel_id AND cd.ingested_at = c.ingested_at
)
SELECT r.request_id, count(old_at) AS n_panels, count(current_at) - count(old_at) AS n_new,
       count(*) FILTER (old_at <> current_at) AS n_outdated,
       max(current_at) FILTER (old_at <> current_at) AS last_change_at,
       max(abs(current_uniformity - old_uniformity)) FILTER (old_at <> current_at) AS max_change_pct
FROM analysis_requests r LEFT JOIN compared USING (request_id) GROUP BY ALL
"""
