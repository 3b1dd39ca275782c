-- Pass or fail against each model's configured threshold.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
t AS (SELECT run_id, model_id, accuracy, coalesce(m.config.threshold, 0.9) AS threshold
      FROM cur LEFT JOIN models m USING (model_id))
SELECT run_id, model_id, accuracy, threshold,
       CASE WHEN accuracy >= threshold THEN 'pass' ELSE 'fail' END AS status
FROM t
