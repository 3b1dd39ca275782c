-- Every current run with its pass flag at 0.8.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
)
SELECT run_id, model_id, task, accuracy, latency_ms, checkpoint_epoch, coalesce(accuracy >= 0.8, false) AS pass
FROM cur
