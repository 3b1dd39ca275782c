-- Logging faults per training run.
WITH d AS (
  SELECT train_id, model_id, epoch, score, loss, logged_at, count(*) AS c
  FROM epoch_scores GROUP BY train_id, model_id, epoch, score, loss, logged_at
),
pe AS (
  SELECT train_id, epoch, count(*) AS versions, sum(c) AS lines, count(*) FILTER (WHERE (lower(CAST(score AS VARCHAR)) LIKE '%nan')) AS nan
  FROM d GROUP BY train_id, epoch
)
SELECT train_id, sum(lines)::BIGINT AS n_lines, sum(lines - versions)::BIGINT AS n_repeats,
       count(*) FILTER (WHERE epoch >= 1 AND versions >= 2) AS n_relogged,
       coalesce(sum(lines) FILTER (WHERE epoch < 1), 0)::BIGINT AS n_bad_epoch,
       sum(nan)::BIGINT AS n_nan,
       max(epoch) FILTER (WHERE epoch >= 1) AS max_epoch,
       coalesce(max(epoch) FILTER (WHERE epoch >= 1) - count(*) FILTER (WHERE epoch >= 1), 0)::BIGINT AS n_gaps
FROM pe GROUP BY train_id
