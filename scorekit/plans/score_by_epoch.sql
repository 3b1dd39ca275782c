-- One epoch-to-score map per training run.
WITH dedup AS (
  SELECT * FROM epoch_scores WHERE epoch >= 1
  QUALIFY row_number() OVER (PARTITION BY train_id, epoch ORDER BY logged_at DESC) = 1
),
pts AS (SELECT * FROM dedup WHERE NOT (lower(CAST(score AS VARCHAR)) LIKE '%nan'))
SELECT train_id, map_from_entries(list({'k': epoch, 'v': score} ORDER BY epoch)) AS scores,
       count(*)::INTEGER AS n_points
FROM pts GROUP BY train_id
