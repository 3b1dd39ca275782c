-- Validation score at the epoch of each evaluated checkpoint, less the reported accuracy.
WITH cur AS (
  SELECT * FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
curve AS (
  SELECT train_id, epoch, CASE WHEN NOT lower(CAST(score AS VARCHAR)) LIKE '%nan' THEN score END AS curve_score
  FROM epoch_scores WHERE epoch >= 1
  QUALIFY row_number() OVER (PARTITION BY train_id, epoch ORDER BY logged_at DESC) = 1
),
clean AS (SELECT run_id, model_id, CASE WHEN lower(CAST(accuracy AS VARCHAR)) LIKE '%nan' THEN NULL WHEN accuracy BETWEEN 0 AND 1 THEN accuracy END AS accuracy FROM cur)
SELECT c.run_id, model_id, c.train_id, c.epoch, accuracy, curve_score, curve_score - accuracy AS gap
FROM run_checkpoints c LEFT JOIN clean USING (run_id)
LEFT JOIN curve ON curve.train_id = c.train_id AND curve.epoch = c.epoch
