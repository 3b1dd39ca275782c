-- Validation loss truncated toward zero.
SELECT train_id, epoch, logged_at, loss,
       CASE WHEN (lower(CAST(loss AS VARCHAR)) LIKE '%nan') OR isinf(loss) THEN NULL ELSE TRY_CAST(trunc(loss) AS BIGINT) END AS loss_int
FROM epoch_scores
