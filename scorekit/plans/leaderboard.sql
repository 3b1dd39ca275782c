-- Current runs at 0.8 accuracy or better, best first, ranked.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY accuracy DESC, run_id) AS rank, run_id, model_id, task, checkpoint_epoch,
       accuracy, latency_ms, n_correct, n_examples, ts, received_at, notes
FROM cur WHERE accuracy >= 0.8
