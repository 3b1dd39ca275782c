-- Runs that no other run of the task beats on accuracy and latency together.
WITH cur AS (
  SELECT * FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
clean AS (
  SELECT run_id, lower(regexp_replace(translate(task, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS task_key,
         model_id, CASE WHEN lower(CAST(accuracy AS VARCHAR)) LIKE '%nan' THEN NULL WHEN accuracy BETWEEN 0 AND 1 THEN accuracy END AS accuracy, latency_ms
  FROM cur
),
kept AS (SELECT * FROM clean WHERE accuracy IS NOT NULL AND latency_ms >= 1)
SELECT * FROM kept b WHERE NOT EXISTS (
  SELECT 1 FROM kept a
  WHERE a.task_key IS NOT DISTINCT FROM b.task_key AND a.accuracy >= b.accuracy AND a.latency_ms <= b.latency_ms
    AND (a.accuracy > b.accuracy OR a.latency_ms < b.latency_ms))
