-- Accuracy per model and true class, with the 95% Wilson interval.
WITH cur AS (
  SELECT * FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
last_lines AS (
  SELECT * FROM example_results
  QUALIFY row_number() OVER (PARTITION BY run_id, example_id ORDER BY line_id DESC) = 1
),
labelled AS (
  SELECT run_id, lower(regexp_replace(translate(true_label, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS class_label,
         lower(regexp_replace(translate(predicted_label, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS predicted
  FROM last_lines WHERE true_label IS NOT NULL
),
counts AS (
  SELECT model_id, class_label, count(*) AS n, count(*) FILTER (WHERE class_label = predicted) AS k
  FROM labelled LEFT JOIN cur USING (run_id) GROUP BY ALL
)
SELECT model_id, class_label, n AS n_examples, k AS n_correct, k / n AS accuracy,
       CASE WHEN k = 0 THEN 0.0::DOUBLE ELSE (k / n + 3.8416 / (2 * n) - 1.96 * sqrt(k / n * (1 - k / n) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) END AS ci_low,
       CASE WHEN k = n THEN 1.0::DOUBLE ELSE (k / n + 3.8416 / (2 * n) + 1.96 * sqrt(k / n * (1 - k / n) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) END AS ci_high
FROM counts
