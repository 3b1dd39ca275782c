-- Current-run accuracy summary per task as stored.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
)
SELECT task, count(accuracy) AS n, avg(accuracy) AS mean, min(accuracy) AS minimum, max(accuracy) AS maximum,
       count(*) FILTER (WHERE accuracy >= 0.8) AS above_threshold
FROM cur GROUP BY task
