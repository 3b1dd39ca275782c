-- Current runs whose accuracy disagrees with n_correct / n_examples.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
c AS (
  SELECT run_id, accuracy, n_correct, n_examples, n_correct::DOUBLE / n_examples::DOUBLE AS ratio FROM cur
  WHERE accuracy IS NOT NULL AND n_correct IS NOT NULL AND n_examples > 0
)
SELECT * FROM (
  SELECT run_id, accuracy, n_correct, n_examples, ratio,
         CASE WHEN n_correct > n_examples THEN 'over_count'
              WHEN abs(accuracy - ratio) > 0.0005 THEN 'mismatch' END AS reason
  FROM c) WHERE reason IS NOT NULL
