-- Accuracy as a whole percentage, truncated toward zero.
WITH r AS (SELECT run_id, received_at, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy FROM eval_runs)
SELECT run_id, received_at, accuracy,
       CASE WHEN isinf(accuracy) THEN NULL ELSE TRY_CAST(trunc(accuracy * 100.0) AS BIGINT) END AS percent
FROM r
