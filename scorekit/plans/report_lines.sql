-- One status sentence per current run.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
)
SELECT run_id,
       'Model ' || m.model_name || ' reached '
         || (CASE WHEN accuracy IS NOT NULL THEN printf('%.0f%%', accuracy * 100.0) END)
         || ' accuracy after ' || CAST(checkpoint_epoch AS VARCHAR) || ' epoches.' AS line
FROM cur LEFT JOIN models m USING (model_id)
