-- Structure of eval_runs: position, name, type, non-missing count and row total.
SELECT 0::INTEGER AS position, 'run_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (run_id IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 1::INTEGER AS position, 'model_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (model_id IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 2::INTEGER AS position, 'task' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT (task IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 3::INTEGER AS position, 'checkpoint_epoch' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (checkpoint_epoch IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 4::INTEGER AS position, 'accuracy' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (accuracy IS NULL OR (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan'))) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 5::INTEGER AS position, 'latency_ms' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (latency_ms IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 6::INTEGER AS position, 'n_correct' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (n_correct IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 7::INTEGER AS position, 'n_examples' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (n_examples IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 8::INTEGER AS position, 'ts' AS column_name, 'timestamp' AS data_type, count(*) FILTER (WHERE NOT (ts IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 9::INTEGER AS position, 'received_at' AS column_name, 'timestamp' AS data_type, count(*) FILTER (WHERE NOT (received_at IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
UNION ALL
SELECT 10::INTEGER AS position, 'notes' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT (notes IS NULL)) AS non_missing, count(*) AS n_rows FROM eval_runs
