-- Current runs with accuracy as reported, as a percentage, from counts or from the metric log.
WITH cur AS (
  SELECT run_id, CASE WHEN lower(CAST(accuracy AS VARCHAR)) LIKE '%nan' THEN NULL ELSE accuracy END AS accuracy, n_correct, n_examples
  FROM eval_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
texts AS (
  SELECT run_id, logged_at, line_id, regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM metric_text WHERE metric = 'accuracy'
),
lines AS (
  SELECT run_id, logged_at, line_id, TRY_CAST(replace(t, '_', '') AS DOUBLE) AS logged
  FROM texts WHERE regexp_full_match(t, '[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?')
),
latest AS (SELECT run_id, arg_max(logged, (logged_at, line_id)) AS logged FROM lines WHERE logged BETWEEN 0 AND 1 GROUP BY run_id)
SELECT run_id,
       CASE WHEN accuracy BETWEEN 0 AND 1 THEN accuracy WHEN accuracy / 100 BETWEEN 0 AND 1 THEN accuracy / 100
            WHEN n_examples > 0 AND n_correct / n_examples BETWEEN 0 AND 1 THEN n_correct / n_examples ELSE logged END AS accuracy,
       CASE WHEN accuracy BETWEEN 0 AND 1 THEN 'reported' WHEN accuracy / 100 BETWEEN 0 AND 1 THEN 'percent'
            WHEN n_examples > 0 AND n_correct / n_examples BETWEEN 0 AND 1 THEN 'counts' WHEN logged IS NOT NULL THEN 'log' ELSE 'none' END AS source
FROM cur LEFT JOIN latest USING (run_id)
