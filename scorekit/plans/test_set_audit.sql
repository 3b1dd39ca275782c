-- Per example: its label, the models that solved it and the label most of them agree on.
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
examples AS (SELECT example_id, arg_max(label, line_id) AS class_label, count(*) AS n_models FROM answers GROUP BY example_id),
agreed AS (
  SELECT example_id, predicted FROM answers JOIN examples USING (example_id)
  WHERE predicted IS NOT NULL GROUP BY example_id, predicted, n_models HAVING 2 * count(*) > n_models
)
SELECT example_id, class_label, n_models,
       (SELECT count(*) FROM answers a WHERE a.example_id = e.example_id AND a.predicted = e.class_label) AS n_correct,
       predicted AS majority_label, coalesce(predicted <> class_label, false) AS suspect
FROM examples e LEFT JOIN agreed USING (example_id)
