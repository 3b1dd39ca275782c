-- Per metric: all, NULL, unparseable, NaN and good lines.
WITH p AS (
  SELECT metric, value_text, regexp_full_match(value_text, '[ \t\n\x0B\f\r]*[+-]?((([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?|(?i:inf(inity)?|nan))[ \t\n\x0B\f\r]*') AS num, CASE WHEN NOT regexp_full_match(value_text, '[ \t\n\x0B\f\r]*[+-]?((([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?|(?i:inf(inity)?|nan))[ \t\n\x0B\f\r]*') THEN NULL WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '[+-]?(?i:nan)') THEN 'NaN'::DOUBLE WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '-(?i:inf(inity)?)') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', ''), '[+]?(?i:inf(inity)?)') THEN 'Infinity'::DOUBLE ELSE TRY_CAST(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', '') AS DOUBLE) END AS v FROM metric_text
)
SELECT metric, count(*) AS n_lines, count(*) FILTER (WHERE value_text IS NULL) AS n_null,
       count(*) FILTER (WHERE value_text IS NOT NULL AND NOT num) AS n_bad,
       count(*) FILTER (WHERE num AND (lower(CAST(v AS VARCHAR)) LIKE '%nan')) AS n_nan,
       count(*) FILTER (WHERE num AND NOT (lower(CAST(v AS VARCHAR)) LIKE '%nan')) AS n_ok
FROM p GROUP BY metric
