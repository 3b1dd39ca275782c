-- n_correct / n_examples with 0.0 where division is impossible.
SELECT run_id, received_at, n_correct, n_examples,
       CASE WHEN n_correct IS NULL OR n_examples IS NULL OR n_examples = 0 THEN 0.0
            ELSE n_correct::DOUBLE / n_examples::DOUBLE END AS ratio
FROM eval_runs
