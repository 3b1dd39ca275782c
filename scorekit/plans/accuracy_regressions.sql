-- Runs significantly below the same model's run before on the same task.
WITH cur AS (
  SELECT * FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
kept AS (
  SELECT run_id, model_id, ts, n_correct AS k, n_examples AS n,
         lower(regexp_replace(translate(task, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS task_key
  FROM cur WHERE n_examples > 0 AND n_correct BETWEEN 0 AND n_examples
),
pairs AS (
  SELECT *, lag(run_id) OVER w AS previous_run_id, lag(k) OVER w AS k0, lag(n) OVER w AS n0
  FROM kept WINDOW w AS (PARTITION BY model_id, task_key ORDER BY ts, run_id)
),
tested AS (
  SELECT *, (k0 / n0 - k / n) / nullif(sqrt((k + k0) / (n + n0) * (1 - (k + k0) / (n + n0)) * (1 / n + 1 / n0)), 0) AS z
  FROM pairs WHERE previous_run_id IS NOT NULL
)
SELECT run_id, model_id, task_key, previous_run_id, k / n AS share, k0 / n0 AS previous_share, z
FROM tested WHERE z >= 1.96
