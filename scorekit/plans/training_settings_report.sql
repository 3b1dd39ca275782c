-- How well training runs did per family, optimizer and power of ten of the learning rate.
WITH dedup AS (
  SELECT * FROM epoch_scores WHERE epoch >= 1
  QUALIFY row_number() OVER (PARTITION BY train_id, epoch ORDER BY logged_at DESC) = 1
),
points AS (
  SELECT train_id, model_id, epoch, score, row_number() OVER (PARTITION BY train_id ORDER BY epoch) AS i
  FROM dedup WHERE NOT regexp_matches(CAST(score AS VARCHAR), '(?i)nan|inf')
),
best AS (SELECT train_id, any_value(model_id) AS model_id, max(score) AS best FROM points GROUP BY train_id),
powers AS (SELECT k, CAST('1e' || k AS DOUBLE) AS low, CAST('1e' || (k + 1) AS DOUBLE) AS high FROM range(-30, 30) t(k)),
settings AS (
  SELECT m.model_id, m.family, m.config.optimizer AS optimizer, CAST(k AS INTEGER) AS lr_exponent
  FROM models m LEFT JOIN powers ON m.config.learning_rate >= low AND m.config.learning_rate < high
)
SELECT family, optimizer, lr_exponent, count(DISTINCT model_id) AS n_models, count(*) AS n_runs, avg(best) AS mean_best,
       count(*) FILTER (WHERE best >= 0.8) AS n_reached
FROM best LEFT JOIN settings USING (model_id) GROUP BY ALL
