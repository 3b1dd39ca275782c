-- Latency scaled between 50 and 300 ms, not clamped.
SELECT run_id, received_at, latency_ms, (latency_ms::DOUBLE - 50.0) / 250.0 AS latency_scaled
FROM eval_runs
