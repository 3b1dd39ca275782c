-- eval_runs with NaN accuracy as NULL, every row kept.
SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct, n_examples,
       ts, received_at, notes
FROM eval_runs
