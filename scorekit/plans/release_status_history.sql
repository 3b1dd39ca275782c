-- Periods of unchanged release decisions per model.
WITH cur AS (
  SELECT * FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
gated AS (
  SELECT run_id, model_id, ts,
         CASE WHEN acc >= 0.85 AND latency_ms BETWEEN 0 AND 100 THEN 'ship it'
              WHEN acc >= 0.85 AND latency_ms > 100 THEN 'too slow' ELSE 'keep training' END AS gate
  FROM (SELECT *, CASE WHEN lower(CAST(accuracy AS VARCHAR)) LIKE '%nan' THEN NULL WHEN accuracy BETWEEN 0 AND 1 THEN accuracy END AS acc FROM cur)
),
flagged AS (
  SELECT *, gate IS DISTINCT FROM lag(gate) OVER (PARTITION BY model_id ORDER BY ts, run_id) AS begins FROM gated
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY model_id ORDER BY ts, run_id) AS period FROM flagged
),
periods AS (
  SELECT model_id, period::BIGINT AS period, any_value(gate) AS gate, count(*) AS n_runs, min(ts) AS valid_from
  FROM numbered GROUP BY model_id, period
)
SELECT *, lead(valid_from) OVER (PARTITION BY model_id ORDER BY period) AS valid_to FROM periods
