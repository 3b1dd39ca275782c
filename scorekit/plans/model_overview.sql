-- Each registered model with its evaluation, training and matrix activity.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
clean AS (
  SELECT run_id, model_id, task, lower(regexp_replace(translate(task, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS task_key, checkpoint_epoch,
         CASE WHEN accuracy BETWEEN 0 AND 1 THEN accuracy END AS accuracy,
         latency_ms, CASE WHEN latency_ms >= 0 THEN latency_ms END AS latency_clean,
         n_correct, n_examples, ts, received_at
  FROM cur
),
e AS (SELECT model_id, count(*) AS n, max(accuracy) AS best FROM clean GROUP BY model_id),
t AS (SELECT model_id, count(DISTINCT train_id) AS n FROM epoch_scores GROUP BY model_id),
g AS (SELECT model_id, count(*) AS n FROM score_grid GROUP BY model_id)
SELECT m.model_id, m.model_name, m.family, coalesce(e.n, 0) AS n_eval_runs, e.best AS best_accuracy,
       coalesce(t.n, 0) AS n_train_runs, coalesce(g.n, 0) AS n_grid_rows
FROM models m LEFT JOIN e USING (model_id) LEFT JOIN t USING (model_id) LEFT JOIN g USING (model_id)
