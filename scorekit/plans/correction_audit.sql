-- Runs with two or more distinct deliveries: first and latest values.
WITH d AS (
  SELECT DISTINCT run_id, received_at, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms FROM eval_runs
),
r AS (
  SELECT run_id, count(DISTINCT received_at) AS n_versions, min(received_at) AS first_received,
         max(received_at) AS last_received,
         arg_min({'a': accuracy, 'l': latency_ms}, received_at) AS f,
         arg_max({'a': accuracy, 'l': latency_ms}, received_at) AS l
  FROM d GROUP BY run_id
)
SELECT run_id, n_versions, first_received, last_received, f.a AS first_accuracy, l.a AS last_accuracy,
       f.l AS first_latency_ms, l.l AS last_latency_ms, l.a - f.a AS accuracy_change
FROM r WHERE n_versions >= 2
