-- Current-run accuracy mean, population deviation, minimum and maximum per model.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
)
SELECT model_id, avg(accuracy) AS mean, stddev_pop(accuracy) AS std_pop, min(accuracy) AS minimum,
       max(accuracy) AS maximum
FROM cur GROUP BY model_id
