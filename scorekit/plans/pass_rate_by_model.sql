-- Share of each model's scored current runs reaching 0.8.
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
p AS (
  SELECT model_id, count(*) AS n_runs, count(accuracy) AS n_scored, count(*) FILTER (WHERE accuracy >= 0.8) AS n_pass
  FROM clean GROUP BY model_id
)
SELECT p.model_id, m.model_name, m.family, n_runs, n_scored, n_pass,
       CASE WHEN n_scored > 0 THEN n_pass::DOUBLE / n_scored END AS pass_rate
FROM p LEFT JOIN models m USING (model_id)
