-- Current runs slower than their task key's interpolated 99th latency percentile.
-- DuckDB has no NFKC normalisation; the task key folds the full-width Latin letters,
-- digits and the ideographic space with translate, then trims and lower-cases.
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
cleanlat AS (SELECT * EXCLUDE (latency_ms, latency_clean), latency_clean AS latency_ms FROM clean),
l AS (SELECT * FROM cleanlat WHERE latency_ms IS NOT NULL),
p AS (SELECT task_key, quantile_cont(latency_ms::DOUBLE, 0.99) AS p99 FROM l GROUP BY task_key)
SELECT l.run_id, l.task_key, l.model_id, l.latency_ms, p.p99
FROM l JOIN p ON l.task_key IS NOT DISTINCT FROM p.task_key
WHERE l.latency_ms > p.p99
