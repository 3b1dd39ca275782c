"""Jobs without an exact answer, checked against brute force on the small tables: sketch
quantiles within their rank error, distinct-count estimates within 5%, and the final-score
forecast against held-out epochs."""

from __future__ import annotations

import math

import pytest

from compare import duck_rows
from scorekit.plans import curves, evaluation

TASK_KEY = ("lower(regexp_replace(translate(task, 'ｑａＱＡ', 'qaQA'), '^\\s+|\\s+$', '', 'g'))")
CURRENT = """
WITH cur AS (
  SELECT *, CASE WHEN NOT (lower(CAST(accuracy AS VARCHAR)) LIKE '%nan') AND accuracy BETWEEN 0 AND 1
                 THEN accuracy END AS acc,
         CASE WHEN latency_ms >= 0 THEN latency_ms END AS lat
  FROM eval_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC) = 1
)
"""


def _ranks_ok(value, sorted_values, q, slack):
    """Whether ``value`` sits at a rank within ``slack`` positions of q * n in the sorted list."""
    n = len(sorted_values)
    target = q * n
    positions = [i for i, v in enumerate(sorted_values) if v == value]
    if not positions:
        return False
    lo, hi = positions[0], positions[-1] + 1
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accuracy_quartile_sketch_is_within_its_rank_error(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    _, rows = duck_rows(data_dir, CURRENT + f"SELECT {TASK_KEY} AS k, list(acc ORDER BY acc) FROM cur "
                                             "WHERE acc IS NOT NULL GROUP BY k")
    exact = dict(rows)
    got = evaluation.approx_accuracy_quartiles_by_task(spark, data_dir).collect()
    assert {r["task_key"] for r in got} == set(exact)
    for r in got:
        values = list(exact[r["task_key"]])
        assert r["n"] == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _ranks_ok(r[name], values, q, slack), (r["task_key"], name)
        assert r["q25"] <= r["q50"] <= r["q75"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latency_percentile_sketch_is_within_its_rank_error(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    _, rows = duck_rows(data_dir, CURRENT + "SELECT model_id, list(lat ORDER BY lat) FROM cur "
                                             "WHERE lat IS NOT NULL GROUP BY model_id")
    exact = dict(rows)
    got = evaluation.approx_latency_percentiles_by_model(spark, data_dir).collect()
    assert {r["model_id"] for r in got} == set(exact)
    for r in got:
        values = list(exact[r["model_id"]])
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _ranks_ok(r[name], values, q, slack), (r["model_id"], name)
        assert r["p50"] <= r["p90"] <= r["p99"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_distinct_model_estimate_is_within_five_percent(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    _, rows = duck_rows(data_dir, f"SELECT {TASK_KEY} AS k, count(*), count(DISTINCT model_id) "
                                  "FROM eval_runs GROUP BY k")
    exact = {k: (n, d) for k, n, d in rows}
    got = evaluation.approx_distinct_models_per_task(spark, data_dir).collect()
    assert {r["task_key"] for r in got} == set(exact)
    for r in got:
        n_rows, n_models = exact[r["task_key"]]
        assert r["n_rows"] == n_rows
        assert abs(r["n_models_est"] - n_models) <= 0.05 * n_models


def test_forecast_beats_the_last_early_score_on_held_out_epochs(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.01"
    rows = curves.final_accuracy_forecast(spark, data_dir).collect()
    assert rows and all(0.0 <= r["forecast"] <= 1.0 for r in rows)
    assert all(r["forecast"] >= r["early_best"] or r["early_best"] > 1.0 for r in rows)
    # The runs that go on beyond the early epochs are the held-out test.
    held_out = [r for r in rows if r["n_points"] > r["n_early"] >= 2]
    forecast_error = sum(r["abs_error"] for r in held_out) / len(held_out)
    naive_error = sum(abs(r["early_best"] - r["actual_best"]) for r in held_out) / len(held_out)
    assert forecast_error < naive_error


def test_describe_sketch_quartiles_are_within_their_rank_error(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.01"
    got = {r["column_name"]: r for r in evaluation.describe(spark, data_dir, approx=True).collect()}
    exact = {r["column_name"]: r for r in evaluation.describe(spark, data_dir).collect()}
    for col in ("latency_ms", "checkpoint_epoch", "n_examples"):
        _, rows = duck_rows(data_dir, f"SELECT list({col}::DOUBLE ORDER BY {col}) FROM eval_runs WHERE {col} IS NOT NULL")
        values = list(rows[0][0])
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _ranks_ok(got[col][name], values, q, slack), (col, name)
        for name in ("count", "mean", "std", "min", "max"):
            assert got[col][name] == pytest.approx(exact[col][name])
