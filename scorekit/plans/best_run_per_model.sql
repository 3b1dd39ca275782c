-- Each model's most accurate current run.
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
)
SELECT model_id, run_id, task, accuracy, latency_ms, ts, n_scored FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY accuracy DESC, ts, run_id) AS rn,
         count(*) OVER (PARTITION BY model_id) AS n_scored
  FROM clean WHERE accuracy IS NOT NULL) WHERE rn = 1
