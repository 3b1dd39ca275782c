-- Best versus final validation score per training run.
WITH dedup AS (
  SELECT * FROM epoch_scores WHERE epoch >= 1
  QUALIFY row_number() OVER (PARTITION BY train_id, epoch ORDER BY logged_at DESC) = 1
),
pts AS (SELECT * FROM dedup WHERE NOT (lower(CAST(score AS VARCHAR)) LIKE '%nan')),
r AS (
  SELECT *, max(score) OVER (PARTITION BY train_id) AS best, max(epoch) OVER (PARTITION BY train_id) AS last
  FROM pts
)
SELECT train_id, any_value(model_id) AS model_id, min(epoch) FILTER (WHERE score = best) AS best_epoch,
       max(best) AS best_score, max(last) AS final_epoch, max(score) FILTER (WHERE epoch = last) AS final_score,
       max(best) - max(score) FILTER (WHERE epoch = last) AS "drop"
FROM r GROUP BY train_id
