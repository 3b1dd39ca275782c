-- Accuracy times 100.
WITH r AS (SELECT run_id, received_at, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy FROM eval_runs)
SELECT run_id, received_at, accuracy, accuracy * 100.0 AS scaled FROM r
