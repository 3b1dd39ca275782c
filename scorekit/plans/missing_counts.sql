-- Missing cells per eval_runs column (NaN counts as missing in accuracy).
SELECT 0::INTEGER AS position, 'run_id' AS column_name, count(*) FILTER (WHERE run_id IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 1::INTEGER AS position, 'model_id' AS column_name, count(*) FILTER (WHERE model_id IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 2::INTEGER AS position, 'task' AS column_name, count(*) FILTER (WHERE task IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 3::INTEGER AS position, 'checkpoint_epoch' AS column_name, count(*) FILTER (WHERE checkpoint_epoch IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 4::INTEGER AS position, 'accuracy' AS column_name, count(*) FILTER (WHERE accuracy IS NULL OR (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan')) AS n_missing FROM eval_runs
UNION ALL
SELECT 5::INTEGER AS position, 'latency_ms' AS column_name, count(*) FILTER (WHERE latency_ms IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 6::INTEGER AS position, 'n_correct' AS column_name, count(*) FILTER (WHERE n_correct IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 7::INTEGER AS position, 'n_examples' AS column_name, count(*) FILTER (WHERE n_examples IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 8::INTEGER AS position, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 9::INTEGER AS position, 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS n_missing FROM eval_runs
UNION ALL
SELECT 10::INTEGER AS position, 'notes' AS column_name, count(*) FILTER (WHERE notes IS NULL) AS n_missing FROM eval_runs
