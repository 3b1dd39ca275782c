-- Profile of the five measure columns of eval_runs.
SELECT 'accuracy' AS column_name, count((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END)) AS count, avg((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END)) AS mean, stddev_samp((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END)) AS std,
       min((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END)) AS min, quantile_cont((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END), 0.25) AS q25, quantile_cont((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END), 0.5) AS q50,
       quantile_cont((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END), 0.75) AS q75, max((CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END)) AS max
FROM eval_runs
UNION ALL
SELECT 'latency_ms' AS column_name, count(latency_ms::DOUBLE) AS count, avg(latency_ms::DOUBLE) AS mean, stddev_samp(latency_ms::DOUBLE) AS std,
       min(latency_ms::DOUBLE) AS min, quantile_cont(latency_ms::DOUBLE, 0.25) AS q25, quantile_cont(latency_ms::DOUBLE, 0.5) AS q50,
       quantile_cont(latency_ms::DOUBLE, 0.75) AS q75, max(latency_ms::DOUBLE) AS max
FROM eval_runs
UNION ALL
SELECT 'checkpoint_epoch' AS column_name, count(checkpoint_epoch::DOUBLE) AS count, avg(checkpoint_epoch::DOUBLE) AS mean, stddev_samp(checkpoint_epoch::DOUBLE) AS std,
       min(checkpoint_epoch::DOUBLE) AS min, quantile_cont(checkpoint_epoch::DOUBLE, 0.25) AS q25, quantile_cont(checkpoint_epoch::DOUBLE, 0.5) AS q50,
       quantile_cont(checkpoint_epoch::DOUBLE, 0.75) AS q75, max(checkpoint_epoch::DOUBLE) AS max
FROM eval_runs
UNION ALL
SELECT 'n_correct' AS column_name, count(n_correct::DOUBLE) AS count, avg(n_correct::DOUBLE) AS mean, stddev_samp(n_correct::DOUBLE) AS std,
       min(n_correct::DOUBLE) AS min, quantile_cont(n_correct::DOUBLE, 0.25) AS q25, quantile_cont(n_correct::DOUBLE, 0.5) AS q50,
       quantile_cont(n_correct::DOUBLE, 0.75) AS q75, max(n_correct::DOUBLE) AS max
FROM eval_runs
UNION ALL
SELECT 'n_examples' AS column_name, count(n_examples::DOUBLE) AS count, avg(n_examples::DOUBLE) AS mean, stddev_samp(n_examples::DOUBLE) AS std,
       min(n_examples::DOUBLE) AS min, quantile_cont(n_examples::DOUBLE, 0.25) AS q25, quantile_cont(n_examples::DOUBLE, 0.5) AS q50,
       quantile_cont(n_examples::DOUBLE, 0.75) AS q75, max(n_examples::DOUBLE) AS max
FROM eval_runs
