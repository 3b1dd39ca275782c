-- One cleaned row per training run and epoch.
SELECT train_id, model_id, epoch, CASE WHEN (lower(CAST(score AS VARCHAR)) LIKE '%nan') THEN NULL ELSE score END AS score, loss, logged_at
FROM epoch_scores WHERE epoch >= 1
QUALIFY row_number() OVER (PARTITION BY train_id, epoch ORDER BY logged_at DESC) = 1
