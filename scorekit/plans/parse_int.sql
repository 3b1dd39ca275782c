-- epochs lines whose text is a 64-bit integer or NULL, strictly parsed.
SELECT line_id, run_id, TRY_CAST(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', '') AS BIGINT) AS value
FROM metric_text
WHERE metric = 'epochs' AND (value_text IS NULL OR (regexp_full_match(value_text, '[ \t\n\x0B\f\r]*[+-]?[0-9](_?[0-9])*[ \t\n\x0B\f\r]*') AND TRY_CAST(replace(regexp_replace(value_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '_', '') AS BIGINT) IS NOT NULL))
