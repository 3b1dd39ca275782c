-- Current runs numbered per model in (ts, run_id) order.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
)
SELECT model_id, run_id, ts, row_number() OVER (PARTITION BY model_id ORDER BY ts, run_id) AS seq FROM cur
