-- Current runs whose reported accuracy differs from the latest logged one.
WITH cur AS (
  SELECT run_id, model_id, task, checkpoint_epoch, CASE WHEN (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') THEN NULL ELSE accuracy END AS accuracy, latency_ms, n_correct,
         n_examples, ts, received_at, notes
  FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
),
lines AS (
  SELECT run_id, line_id, logged_at, CASE WHEN NOT regexp_full_match(value_text, '[ \t\n\x0B\f\r]*[+-]?((([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?|(?i:inf(inity)?|nan))[ \t\n\x0B\f\r]*') THEN NULL WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '[+-]?(?i:nan)') THEN 'NaN'::DOUBLE WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '-(?i:inf(inity)?)') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '[+]?(?i:inf(inity)?)') THEN 'Infinity'::DOUBLE ELSE TRY_CAST(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', '') AS DOUBLE) END AS logged
  FROM metric_text WHERE metric = 'accuracy' AND regexp_full_match(value_text, '[ \t\n\x0B\f\r]*[+-]?((([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?|(?i:inf(inity)?|nan))[ \t\n\x0B\f\r]*')
),
latest AS (
  SELECT run_id, line_id, logged FROM lines WHERE NOT (lower(CAST(logged AS VARCHAR)) LIKE '%nan')
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, line_id DESC) = 1
)
SELECT * FROM (
  SELECT c.run_id, c.accuracy, l.line_id, l.logged, abs(c.accuracy - l.logged) AS diff
  FROM cur c JOIN latest l USING (run_id) WHERE c.accuracy IS NOT NULL) WHERE diff > 0.005
