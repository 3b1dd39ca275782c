-- What stopping after three points without a rise of 0.02 would have saved and cost.
WITH RECURSIVE dedup AS (
  SELECT * FROM epoch_scores WHERE epoch >= 1
  QUALIFY row_number() OVER (PARTITION BY train_id, epoch ORDER BY logged_at DESC) = 1
),
points AS (
  SELECT train_id, model_id, epoch, score, row_number() OVER (PARTITION BY train_id ORDER BY epoch) AS i
  FROM dedup WHERE NOT regexp_matches(CAST(score AS VARCHAR), '(?i)nan|inf')
),
walk AS (
  SELECT train_id, i, epoch, score AS mark, 0 AS misses FROM points WHERE i = 1
  UNION ALL
  SELECT p.train_id, p.i, p.epoch, CASE WHEN p.score - w.mark >= 0.02 THEN p.score ELSE w.mark END,
         CASE WHEN p.score - w.mark >= 0.02 THEN 0 ELSE w.misses + 1 END
  FROM walk w JOIN points p ON p.train_id = w.train_id AND p.i = w.i + 1 WHERE w.misses < 3
),
stops AS (SELECT train_id, max(epoch) AS stop_epoch FROM walk GROUP BY train_id)
SELECT train_id, any_value(model_id) AS model_id, stop_epoch, max(epoch) - stop_epoch AS saved_epochs,
       max(score) FILTER (WHERE epoch <= stop_epoch) AS kept_score,
       max(score) - max(score) FILTER (WHERE epoch <= stop_epoch) AS lost_score
FROM points JOIN stops USING (train_id) GROUP BY train_id, stop_epoch
