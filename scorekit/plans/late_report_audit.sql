-- Per day of evaluation: runs, late first reports, largest delay, corrections.
WITH per_run AS (
  SELECT run_id, arg_min(ts, received_at) AS ts, min(received_at) AS first_received,
         count(DISTINCT received_at) AS n_versions
  FROM eval_runs GROUP BY run_id
),
d AS (
  SELECT CAST(ts AS DATE) AS day, TRY_CAST(trunc((epoch_us(first_received) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay,
         n_versions
  FROM per_run
)
SELECT day, count(*) AS n_runs, count(*) FILTER (WHERE delay > 86400) AS n_late, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE n_versions >= 2) AS n_corrected
FROM d GROUP BY day
