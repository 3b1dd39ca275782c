-- Latency min-max scaled by the table's smallest and largest latency.
WITH b AS (SELECT min(latency_ms)::DOUBLE AS lo, max(latency_ms)::DOUBLE AS hi FROM eval_runs)
SELECT run_id, received_at, latency_ms,
       CASE WHEN latency_ms IS NULL THEN NULL WHEN hi = lo THEN 0.0
            ELSE (latency_ms - lo) / (hi - lo) END AS latency_norm
FROM eval_runs, b
