-- First epoch reaching 0.8 per training run.
WITH dedup AS (
  SELECT * FROM epoch_scores WHERE epoch >= 1
  QUALIFY row_number() OVER (PARTITION BY train_id, epoch ORDER BY logged_at DESC) = 1
),
pts AS (SELECT * FROM dedup WHERE NOT (lower(CAST(score AS VARCHAR)) LIKE '%nan'))
SELECT train_id, any_value(model_id) AS model_id, count(*) AS n_points,
       min(epoch) FILTER (WHERE score >= 0.8) AS first_epoch,
       arg_min(score, epoch) FILTER (WHERE score >= 0.8) AS score_at_target
FROM pts GROUP BY train_id
