-- Readiness per retailer, dataset and run date, from the last run of each date.
WITH dated AS (SELECT *, run_time::DATE AS run_date FROM report_history),
latest AS (SELECT *, max(run_time) OVER (PARTITION BY retailer_id, run_date) AS last_run FROM dated),
daily AS (
  SELECT retailer_id, dataset_id, run_date, count(*) FILTER (severity = 'HIGH') AS high, count(*) FILTER (severity = 'MEDIUM') AS medium
  FROM latest WHERE run_time = last_run AND record_type = 'FIELD' AND dataset_id IS NOT NULL GROUP BY ALL
),
levels AS (SELECT *, CASE WHEN high > 0 THEN 3 WHEN medium > 0 THEN 2 ELSE 1 END AS level FROM daily),
steps AS (
  SELECT *, max(level) OVER (PARTITION BY retailer_id, run_date) AS worst,
         lag(level) OVER (PARTITION BY retailer_id, dataset_id ORDER BY run_date) AS before
  FROM levels
)
SELECT retailer_id, dataset_id, run_date, high, medium, ['READY', 'READY_WITH_FIXES', 'NOT_READY'][level],
       ['READY', 'READY_WITH_FIXES', 'NOT_READY'][worst], ['READY', 'READY_WITH_FIXES', 'NOT_READY'][before],
       CASE WHEN before IS NULL THEN 'first' WHEN level < before THEN 'improved' WHEN level > before THEN 'worsened' ELSE 'unchanged' END
FROM steps
