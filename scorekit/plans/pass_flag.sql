-- Two-valued pass flag at 0.8 for every eval_runs row.
SELECT run_id, received_at, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, coalesce((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END) >= 0.8, false) AS passed
FROM eval_runs
