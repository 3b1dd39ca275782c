-- eval_runs rows with accuracy >= 0.8 (NaN excluded: DuckDB ranks NaN above every number).
SELECT run_id, model_id, task, checkpoint_epoch, accuracy, latency_ms, n_correct, n_examples, ts, received_at, notes FROM eval_runs WHERE accuracy >= 0.8 AND NOT (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan')
