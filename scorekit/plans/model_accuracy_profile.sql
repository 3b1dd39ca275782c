-- Per model: count, mean, sample deviation, quartiles of current accuracy.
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
SELECT model_id, count(accuracy) AS n, avg(accuracy) AS mean, stddev_samp(accuracy) AS std, min(accuracy) AS min,
       quantile_cont(accuracy, 0.25) AS q25, quantile_cont(accuracy, 0.5) AS q50,
       quantile_cont(accuracy, 0.75) AS q75, max(accuracy) AS max
FROM clean WHERE accuracy IS NOT NULL GROUP BY model_id
