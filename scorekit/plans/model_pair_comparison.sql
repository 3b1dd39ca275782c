-- Pairs of models of which one is significantly better on their shared examples.
WITH cur AS (
  SELECT run_id, model_id FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
last_lines AS (
  SELECT * FROM example_results JOIN cur USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY model_id, example_id ORDER BY line_id DESC) = 1
),
answers AS (
  SELECT model_id, example_id, line_id,
         lower(regexp_replace(translate(true_label, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS label,
         lower(regexp_replace(translate(predicted_label, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS predicted
  FROM last_lines WHERE true_label IS NOT NULL
),
marked AS (SELECT model_id, example_id, coalesce(label = predicted, false) AS ok FROM answers),
pairs AS (
  SELECT a.model_id AS better_model_id, b.model_id AS worse_model_id, count(*) AS n_shared,
         count(*) FILTER (WHERE a.ok AND NOT b.ok) AS n_better_only, count(*) FILTER (WHERE b.ok AND NOT a.ok) AS n_worse_only
  FROM marked a JOIN marked b ON a.example_id = b.example_id AND a.model_id <> b.model_id GROUP BY ALL
)
SELECT *, (n_better_only - n_worse_only) / sqrt(n_better_only + n_worse_only) AS z
FROM pairs WHERE n_better_only > n_worse_only AND (n_better_only - n_worse_only) / sqrt(n_better_only + n_worse_only) >= 1.96
