-- The epoch_scores rows as stored.
SELECT * FROM epoch_scores
