-- The twenty models with the most current runs.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
c AS (SELECT model_id, count(*) AS n_runs FROM cur GROUP BY model_id),
r AS (SELECT row_number() OVER (ORDER BY n_runs DESC, model_id)::INTEGER AS rank, model_id, n_runs,
             n_runs::DOUBLE / sum(n_runs) OVER () AS share FROM c)
SELECT rank, model_id, m.model_name, n_runs, share
FROM r LEFT JOIN models m USING (model_id) WHERE rank <= 20
