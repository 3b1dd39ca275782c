-- Epochs after which loss stops falling and score stops rising by 0.02.
WITH dedup AS (
  SELECT * FROM epoch_scores WHERE epoch >= 1
  QUALIFY row_number() OVER (PARTITION BY train_id, epoch ORDER BY logged_at DESC) = 1
),
points AS (
  SELECT train_id, model_id, epoch, 'loss' AS curve, -loss AS value FROM dedup WHERE NOT regexp_matches(CAST(loss AS VARCHAR), '(?i)nan|inf')
  UNION ALL
  SELECT train_id, model_id, epoch, 'score', score FROM dedup WHERE NOT regexp_matches(CAST(score AS VARCHAR), '(?i)nan|inf')
),
gains AS (
  SELECT *, value - lag(value) OVER (PARTITION BY train_id, curve ORDER BY epoch) AS gain FROM points
),
plateaus AS (
  SELECT train_id, curve, any_value(model_id) AS model_id,
         CASE WHEN count(*) <= 1 THEN NULL
              WHEN max(epoch) FILTER (WHERE gain >= 0.02) IS NULL THEN min(epoch)
              WHEN max(epoch) FILTER (WHERE gain >= 0.02) < max(epoch) THEN max(epoch) FILTER (WHERE gain >= 0.02) END AS plateau
  FROM gains GROUP BY train_id, curve
)
SELECT train_id, any_value(model_id) AS model_id, max(plateau) FILTER (WHERE curve = 'loss') AS loss_plateau,
       max(plateau) FILTER (WHERE curve = 'score') AS score_plateau
FROM plateaus GROUP BY train_id
