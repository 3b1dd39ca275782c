-- The standard release gate for every eval_runs row.
WITH r AS (SELECT run_id, received_at, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms FROM eval_runs)
SELECT run_id, received_at, accuracy, latency_ms,
       CASE WHEN accuracy >= 0.85 AND latency_ms <= 100 THEN 'ship it'
            WHEN accuracy >= 0.85 AND latency_ms > 100 THEN 'too slow'
            ELSE 'keep training' END AS decision
FROM r
