-- 'pass' or 'fail' at 0.9 for every eval_runs row.
SELECT run_id, received_at, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy,
       CASE WHEN (CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END) >= 0.9 THEN 'pass' ELSE 'fail' END AS status
FROM eval_runs
