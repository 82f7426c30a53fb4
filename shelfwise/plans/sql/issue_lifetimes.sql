-- Spells of each issue: an issue opens on a date whose preceding date of the dataset lacks it.
WITH dated AS (SELECT *, run_time::DATE AS run_date FROM report_history),
latest AS (SELECT *, max(run_time) OVER (PARTITION BY retailer_id, run_date) AS last_run FROM dated),
fields AS (SELECT * FROM latest WHERE run_time = last_run AND record_type = 'FIELD' AND dataset_id IS NOT NULL),
dates AS (
  SELECT *, lag(run_date) OVER w AS prev_date, lead(run_date) OVER w AS next_date
  FROM (SELECT DISTINCT retailer_id, dataset_id, run_date FROM fields) WINDOW w AS (PARTITION BY retailer_id, dataset_id ORDER BY run_date)
),
shown AS (
  SELECT DISTINCT retailer_id, dataset_id, column_name, issue_reason, run_date, prev_date, next_date
  FROM fields JOIN dates USING (retailer_id, dataset_id, run_date) WHERE severity IN ('HIGH', 'MEDIUM')
),
marked AS (
  SELECT *, coalesce(lag(run_date) OVER w = prev_date, false) AS goes_on
  FROM shown WINDOW w AS (PARTITION BY retailer_id, dataset_id, column_name, issue_reason ORDER BY run_date)
),
spells AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY retailer_id, dataset_id, column_name, issue_reason ORDER BY run_date) AS spell
  FROM marked
)
SELECT retailer_id, dataset_id, column_name, issue_reason, min(run_date), max(run_date),
       nullif(max(coalesce(next_date, DATE '9999-01-01')), DATE '9999-01-01'), count(*)
FROM spells GROUP BY retailer_id, dataset_id, column_name, issue_reason, spell
