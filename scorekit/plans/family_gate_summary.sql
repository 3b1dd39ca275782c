-- Per model family the current runs and the share shipping under each gate.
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
d AS (SELECT model_id, CASE WHEN accuracy >= 0.85 AND latency_ms <= 100 THEN 'ship it'
            WHEN accuracy >= 0.85 AND latency_ms > 100 THEN 'too slow'
            ELSE 'keep training' END AS gate, CASE WHEN accuracy >= 0.9 AND latency_ms < 300 THEN 'ship it'
            WHEN accuracy >= 0.9 THEN 'accurate but too slow'
            ELSE 'keep training' END AS strict_gate FROM cleanlat)
SELECT m.family, count(*) AS n_runs,
       (count(*) FILTER (WHERE gate = 'ship it'))::DOUBLE / count(*) AS ship_share,
       (count(*) FILTER (WHERE strict_gate = 'ship it'))::DOUBLE / count(*) AS strict_ship_share
FROM d LEFT JOIN models m USING (model_id)
GROUP BY m.family
