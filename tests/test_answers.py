"""Jobs over test answers, training settings and repaired accuracy, on rows made up for the
tests whose results are worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from scorekit.plans import answers, curves, metrics
from scorekit.sources.schemas import SCHEMAS


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(days=n)


def run(run_id, model_id, accuracy=0.5, correct=50, n=100, received=0):
    return (run_id, model_id, "qa", 10, accuracy, 50, correct, n, day(0), day(received), None)


def model(model_id, family, optimizer, rate):
    return (model_id, "m", family, None, None, None if rate is None else (optimizer, rate, 0.9), None, day(0))


NAN = float("nan")
CURVE = [0.65, 0.72, 0.81, 0.84, 0.85, 0.85, 0.85, 0.9]
TABLES = {
    "eval_runs": [
        run(1, 1), run(2, 1), run(3, 2), run(4, 3, received=0), run(4, 2, 0.6, received=4), run(5, 3, 83.5), run(6, 3, -1.0, 40, 80),
        run(7, 3, NAN, 9, 0), run(8, 3, None, 9, 8), run(9, 3, 101.0, None)],
    "metric_text": [(k, run_id, metric, text, day(at)) for k, (run_id, metric, text, at) in enumerate([
        (7, "accuracy", " .7_5 ", 1), (7, "accuracy", "81%", 3), (7, "accuracy", "0.9", 0), (7, "f1", "0.1", 4), (7, "accuracy", "7.5e-1_0", 1),
        (8, "accuracy", "nan", 1), (8, "accuracy", "1.5", 1), (8, "accuracy", None, 1), (1, "accuracy", "0.1", 1)])],
    "example_results": [
        (1, 1, 1, "cat", "dog"), (2, 2, 1, "CAT ", "cat"), (3, 3, 1, "cat", "dog"), (4, 4, 2, "dog", "ｄｏｇ"), (5, 1, 2, "dog", "owl"),
        (6, 5, 2, "fish", "owl"), (7, 1, 3, "cat", None), (8, 3, 4, None, "cat"), (9, 3, 5, "cat", "cat"), (10, 4, 5, None, "cat")],
    "epoch_scores": [
        *[(1, 1, k, s, 0.1, day(0)) for k, s in enumerate(CURVE, 1)], (1, 1, 0, 1.0, 0.1, day(0)), (1, 1, 8, 0.2, 0.1, day(-1)),
        (2, 1, 3, 0.5, 0.1, day(0)), (2, 1, 9, NAN, 0.1, day(0)), (3, 2, 1, NAN, 0.1, day(0)), (4, 2, 1, 0.9, 0.1, day(0)),
        (4, 2, 2, float("inf"), 0.1, day(0)), (5, 8, 2, 0.8, 0.1, day(0)), (5, 8, 4, 0.7, 0.1, day(0)), (6, 3, 1, 0.1, 0.1, day(0)), (7, 4, 1, 0.2, 0.1, day(0))],
    "models": [model(1, "text", "adam", 0.001), model(2, "text", "adam", 0.0099), model(3, None, "sgd", -1.0), model(4, None, "sgd", None)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_audit_finds_examples_whose_label_most_models_reject(spark, tables):
    assert rows(answers.test_set_audit(spark, tables)) == [
        (1, "cat", 2, 1, None, False), (2, "fish", 3, 0, "owl", True), (3, "cat", 1, 0, None, False)]


def test_repaired_accuracy_names_its_source(spark, tables):
    assert rows(metrics.repair_missing_accuracy(spark, tables)) == [
        (1, 0.5, "reported"), (2, 0.5, "reported"), (3, 0.5, "reported"), (4, 0.6, "reported"), (5, 0.835, "percent"),
        (6, 0.5, "counts"), (7, 7.5e-10, "log"), (8, None, "none"), (9, None, "none")]


def test_early_stopping(spark, tables):
    assert rows(curves.early_stopping_savings(spark, tables)) == [
        (1, 1, 7, 1, 0.85, pytest.approx(0.05)), (2, 1, 3, 0, 0.5, 0.0), (4, 2, 1, 0, 0.9, 0.0), (5, 8, 4, 0, 0.8, 0.0),
        (6, 3, 1, 0, 0.1, 0.0), (7, 4, 1, 0, 0.2, 0.0)]


def test_training_settings(spark, tables):
    assert rows(curves.training_settings_report(spark, tables)) == [
        ("text", "adam", -3, 2, 3, pytest.approx((0.9 + 0.5 + 0.9) / 3), 2), (None, "sgd", None, 1, 1, 0.1, 0), (None, None, None, 2, 2, 0.5, 1)]


@pytest.fixture(scope="module")
def many_answers(spark, tmp_path_factory):
    """Answers drawn at random: 12 models of different strength on 90 examples."""
    folder, draw = str(tmp_path_factory.mktemp("answers")), random.Random(4)
    marks = {(m, e): draw.random() < 0.2 + 0.06 * m for m in range(12) for e in range(90) if draw.random() < 0.7}
    lines = [(k, m, e, "cat", "cat" if ok else "dog") for k, ((m, e), ok) in enumerate(marks.items())]
    spark.createDataFrame(lines, SCHEMAS["example_results"]).write.parquet(f"{folder}/example_results.parquet")
    spark.createDataFrame([run(m, m) for m in range(12)], SCHEMAS["eval_runs"]).write.parquet(f"{folder}/eval_runs.parquet")
    return folder, marks


def test_pairs_equal_brute_force_in_any_blocks(spark, many_answers, monkeypatch):
    folder, marks = many_answers
    expected = []
    for a in range(12):
        for b in range(12):
            both = [(marks[a, e], marks[b, e]) for e in range(90) if (a, e) in marks and (b, e) in marks]
            more, less = both.count((True, False)), both.count((False, True))
            if more > less and (more - less) / (more + less) ** 0.5 >= 1.96:
                expected.append((a, b, len(both), more, less, pytest.approx((more - less) / (more + less) ** 0.5)))
    assert len(expected) > 9 and rows(answers.model_pair_comparison(spark, folder)) == sorted(expected, key=lambda r: str((*r[:5], "")))
    monkeypatch.setattr(answers, "MODELS_AT_ONCE", 5)
    monkeypatch.setattr(answers, "ANSWERS_AT_ONCE", 200)
    assert rows(answers.model_pair_comparison(spark, folder)) == sorted(expected, key=lambda r: str((*r[:5], "")))


def test_a_task_returns_only_pairs_that_can_pass():
    """Models that share few examples, drawn at random, besides two examples that all answered."""
    draw = np.random.default_rng(3)
    answered = draw.random((300, 400)) < 0.04
    answered[:, :2] = True
    solved = answered & (draw.random((300, 400)) < np.linspace(0, 1, 300)[:, None])
    table = pd.DataFrame({
        "model_id": np.arange(300) * 7, "own": np.arange(300) % 2, "low": 0, "high": 1,
        "solved": [np.flatnonzero(x) for x in solved], "failed": [np.flatnonzero(x) for x in answered & ~solved]})
    expected = set()
    for a in range(0, 300, 2):
        for b in range(1, 300, 2):
            both = answered[a] & answered[b]
            more, less = int((both & solved[a] & ~solved[b]).sum()), int((both & solved[b] & ~solved[a]).sum())
            if more != less and abs(more - less) >= 1.5 * (more + less) ** 0.5:
                expected.add((a * 7, b * 7, int(both.sum()), more, less))
    got = list(answers._compare(table, 1.5).itertuples(index=False, name=None))
    assert 0 < len(got) < 150 * 150 / 2 and len(set(got)) == len(got) and set(got) == expected


def test_abilities_are_at_the_maximum(spark, many_answers):
    folder, marks = many_answers
    got = answers.model_ability(spark, folder).orderBy("model_id").collect()
    assert [(r.n_answers, r.n_correct) for r in got] == [(sum(k[0] == m for k in marks), sum(ok for k, ok in marks.items() if k[0] == m)) for m in range(12)]
    model, example = np.array(list(marks)).T
    sides = np.zeros((len(marks), 1 + 12 + 90))
    sides[:, 0] = sides[np.arange(len(marks)), 1 + model] = 1
    sides[np.arange(len(marks)), 13 + example] = -1
    x = np.zeros(sides.shape[1])
    for _ in range(50):  # Newton's method on all unknowns at once
        p = 1 / (1 + np.exp(-sides @ x))
        x += np.linalg.solve(np.eye(len(x)) + (sides.T * (p * (1 - p))) @ sides, sides.T @ (np.array(list(marks.values())) - p) - x)
    assert np.allclose([r.strength for r in got], 1 / (1 + np.exp(-(x[0] + x[1:13]))), rtol=1e-5)


def test_no_answers(spark, tmp_path):
    for name in ("example_results", "eval_runs"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (answers.test_set_audit, answers.model_ability, answers.model_pair_comparison):
        assert job(spark, str(tmp_path)).count() == 0
