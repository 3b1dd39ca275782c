-- Both gates and the pass status for every current run.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
)
SELECT run_id, accuracy, latency_ms, CASE WHEN accuracy >= 0.85 AND latency_ms <= 100 THEN 'ship it'
            WHEN accuracy >= 0.85 AND latency_ms > 100 THEN 'too slow'
            ELSE 'keep training' END AS gate, CASE WHEN accuracy >= 0.9 AND latency_ms < 300 THEN 'ship it'
            WHEN accuracy >= 0.9 THEN 'accurate but too slow'
            ELSE 'keep training' END AS strict_gate,
       CASE WHEN accuracy >= 0.9 THEN 'pass' ELSE 'fail' END AS status
FROM cur
