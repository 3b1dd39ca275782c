-- Rows and ids whose model_id is not registered, per referencing table.
SELECT 'eval_runs' AS source_table, count(*) AS n_rows,
       count(*) FILTER (WHERE model_id NOT IN (SELECT model_id FROM models)) AS n_orphan_rows,
       count(DISTINCT model_id) FILTER (WHERE model_id NOT IN (SELECT model_id FROM models)) AS n_orphan_ids
FROM eval_runs
UNION ALL
SELECT 'epoch_scores' AS source_table, count(*) AS n_rows,
       count(*) FILTER (WHERE model_id NOT IN (SELECT model_id FROM models)) AS n_orphan_rows,
       count(DISTINCT model_id) FILTER (WHERE model_id NOT IN (SELECT model_id FROM models)) AS n_orphan_ids
FROM epoch_scores
UNION ALL
SELECT 'score_grid' AS source_table, count(*) AS n_rows,
       count(*) FILTER (WHERE model_id NOT IN (SELECT model_id FROM models)) AS n_orphan_rows,
       count(DISTINCT model_id) FILTER (WHERE model_id NOT IN (SELECT model_id FROM models)) AS n_orphan_ids
FROM score_grid
