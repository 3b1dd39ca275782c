-- Per run the latest numeric value of each logged metric, one column per metric.
WITH lines AS (
  SELECT run_id, metric, line_id, logged_at, CASE WHEN NOT regexp_full_match(value_text, '[ \t\n\x0B\f\r]*[+-]?((([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?|(?i:inf(inity)?|nan))[ \t\n\x0B\f\r]*') THEN NULL WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '[+-]?(?i:nan)') THEN 'NaN'::DOUBLE WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '-(?i:inf(inity)?)') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '[+]?(?i:inf(inity)?)') THEN 'Infinity'::DOUBLE ELSE TRY_CAST(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', '') AS DOUBLE) END AS v
  FROM metric_text WHERE regexp_full_match(value_text, '[ \t\n\x0B\f\r]*[+-]?((([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?|(?i:inf(inity)?|nan))[ \t\n\x0B\f\r]*')
),
latest AS (
  SELECT run_id, metric, v FROM lines WHERE NOT (lower(CAST(v AS VARCHAR)) LIKE '%nan')
  QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, line_id DESC) = 1
)
SELECT run_id, max(v) FILTER (WHERE metric = 'accuracy') AS accuracy, max(v) FILTER (WHERE metric = 'f1') AS f1,
       max(v) FILTER (WHERE metric = 'latency_ms') AS latency_ms, max(v) FILTER (WHERE metric = 'epochs') AS epochs,
       max(v) FILTER (WHERE metric = 'throughput') AS throughput
FROM latest GROUP BY run_id
