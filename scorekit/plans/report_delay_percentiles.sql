-- Per task key the delay of each run's first report: count, percentiles and maximum.
-- DuckDB has no NFKC normalisation; the task key folds the full-width Latin letters,
-- digits and the ideographic space with translate, then trims and lower-cases.
WITH first AS (
  SELECT run_id, task, ts, received_at FROM eval_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at) = 1
),
d AS (
  SELECT lower(regexp_replace(translate(task, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS task_key,
         TRY_CAST(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay_s
  FROM first
)
SELECT task_key, count(*) AS n_runs, quantile_cont(delay_s::DOUBLE, 0.5) AS p50_s,
       quantile_cont(delay_s::DOUBLE, 0.9) AS p90_s, quantile_cont(delay_s::DOUBLE, 0.99) AS p99_s,
       max(delay_s) AS max_delay_s
FROM d GROUP BY task_key
