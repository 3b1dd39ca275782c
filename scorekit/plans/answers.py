"""Jobs over the answers that models gave to test examples (``example_results``).

An answer is a model's last line for an example, whichever of its runs wrote it.  Answers to
examples without a true label are left out.  Labels are compared by their text key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.text import text_key
from scorekit.operators.current import latest_per_key
from scorekit.session import materialize
from scorekit.sources.readers import read_table


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_id, example_id, line_id, ``label`` (the true one) and ``predicted``, as text keys."""
    model_of = read_table(spark, data_dir, "eval_runs").groupBy("run_id").agg(F.max_by("model_id", "received_at").alias("model_id"))
    lines = read_table(spark, data_dir, "example_results").join(model_of, "run_id")
    last = latest_per_key(lines, ["model_id", "example_id"], [F.col("line_id").desc()]).where("true_label is not null")
    return last.select("model_id", "example_id", "line_id", text_key(F.col("true_label")).alias("label"), text_key(F.col("predicted_label")).alias("predicted"))


def _marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_id, example_id and ``correct``; a missing prediction is wrong."""
    return answers(spark, data_dir).select("model_id", "example_id", F.coalesce(F.col("label") == F.col("predicted"), F.lit(False)).alias("correct"))


def test_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per example: how many models answered and solved it, and the label that most of them
    agree on.  An example is suspect if that label isn't its own.

    The example's label is that of its last line.  Votes are counted per label first, so an
    example that many models answered is no more than a few rows when they meet.
    """
    votes = answers(spark, data_dir).groupBy("example_id", "predicted").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("line_id", "label")).alias("last"))
    per_example = votes.groupBy("example_id").agg(
        F.max("last")["label"].alias("class_label"), F.sum("n").alias("n_models"), F.collect_list(F.struct("predicted", "n")).alias("votes"))
    solved = F.filter("votes", lambda v: v["predicted"] == F.col("class_label"))
    agreed = F.filter("votes", lambda v: v["predicted"].isNotNull() & (2 * v["n"] > F.col("n_models")))
    return per_example.select(
        "example_id", "class_label", "n_models", F.coalesce(F.get(solved, F.lit(0))["n"], F.lit(0)).alias("n_correct"),
        F.get(agreed, F.lit(0))["predicted"].alias("majority_label"),
    ).withColumn("suspect", F.coalesce(F.col("majority_label") != F.col("class_label"), F.lit(False)))


MODELS_AT_ONCE, ANSWERS_AT_ONCE, LEAST_BLOCKS = 1_000, 2_000_000, 8
"""Fewest models of a block in large tables, most answers of a block in one task, about, and the
blocks into which smaller tables are cut."""

_CELLS = 1 << 21  # pairs that are counted at a time


def model_pair_comparison(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Pairs of models of which one is significantly better on the examples that both answered,
    by McNemar's test without correction.

    Models are dealt into blocks, and a task compares all answers of two blocks.  So it knows
    its pairs' final counts and returns only those that pass the test; most pairs share an
    example or two.  An answer is sent once for each block, packed with the others of its
    model.  Only if a few models have more answers than a task can take are the examples dealt
    into shares too, and the counts of all shares added up.
    """
    marked = materialize(_marked(spark, data_dir))
    per_model = marked.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"))
    n_answers, n_models, most = per_model.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    blocks = max(1, min(-(-n_models // MODELS_AT_ONCE), max(LEAST_BLOCKS, -(-n_answers // ANSWERS_AT_ONCE))))
    shares = max(1, -(-max(n_answers // blocks, most) // ANSWERS_AT_ONCE))
    packed = marked.groupBy("model_id", F.pmod(F.xxhash64("example_id"), F.lit(shares)).alias("share")).agg(
        F.collect_list(F.when(F.col("correct"), F.col("example_id"))).alias("solved"), F.collect_list(F.when(~F.col("correct"), F.col("example_id"))).alias("failed"))
    own, other = F.pmod(F.xxhash64("model_id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sent = packed.withColumn("own", own.cast("int")).withColumn("other", other).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    least = z if shares == 1 else 0.0

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, least)

    parts = sent.groupBy("low", "high", "share").applyInPandas(compare, "a long, b long, n_shared long, only_a long, only_b long")
    pairs = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n_shared", "only_a", "only_b")])
    first = F.col("only_a") > F.col("only_b")
    more, less = F.greatest("only_a", "only_b"), F.least("only_a", "only_b")
    return pairs.where("only_a <> only_b").select(
        F.when(first, F.col("a")).otherwise(F.col("b")).alias("better_model_id"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("worse_model_id"),
        "n_shared", more.alias("n_better_only"), less.alias("n_worse_only"), ((more - less) / F.sqrt(more + less)).alias("z"),
    ).where(F.col("z") >= z)


def _compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Counts for each two models of different blocks, or of the same one if there is just one.

    Leaves out pairs that share no example or can't reach a z of ``least``.  Examples that many
    of the models answered are counted by matrix products, the others answer by answer.
    """
    ids, low, high = rows["model_id"].to_numpy(), *[np.flatnonzero(rows["own"] == rows[c]) for c in ("low", "high")]
    lists = [*rows["solved"], *rows["failed"]]
    example = pd.factorize(np.concatenate(lists))[0]
    model = np.repeat(np.tile(np.arange(len(ids)), 2), [len(some) for some in lists])
    solved = (np.arange(len(model)) < sum(map(len, rows["solved"]))).astype(np.int64)

    def side(members: np.ndarray, order_by: int) -> tuple[np.ndarray, ...]:
        """Place in ``members``, example and mark of their answers, ordered by one of these."""
        place = np.full(len(ids), -1)
        place[members] = np.arange(len(members))
        some = np.flatnonzero(place[model] >= 0)
        found = place[model[some]], example[some], solved[some]
        order = np.argsort(found[order_by], kind="stable")
        return tuple(x[order] for x in found)

    (xm, xe, xs), (ym, ye, ys) = side(low, 0), side(high, 1)
    n_examples, width = example.max() + 1, len(high)
    answered = np.bincount(ye, minlength=n_examples)
    begin = np.cumsum(answered) - answered
    common = np.bincount(xe, minlength=n_examples) * answered * 50 > len(low) * width
    column = np.cumsum(common) - 1
    out, step = [], max(1, _CELLS // width)
    for k in range(0, len(low), step):
        mine = slice(*np.searchsorted(xm, [k, k + step]))
        m, e, s = xm[mine] - k, xe[mine], xs[mine]
        height = min(step, len(low) - k)
        counts = np.zeros((height * width, 4), dtype=np.int64)  # by mark of the first model, then of the second
        rare = np.flatnonzero(~common[e] & (answered[e] > 0))
        until = np.cumsum(answered[e[rare]])
        for some in np.split(rare, np.searchsorted(until, np.arange(_CELLS, until[-1], _CELLS)) if len(rare) else []):
            n = answered[e[some]]
            at = np.arange(n.sum()) + np.repeat(begin[e[some]] - np.cumsum(n) + n, n)
            counts += np.bincount(np.repeat(m[some] * width * 4 + 2 * s[some], n) + ym[at] * 4 + ys[at], minlength=counts.size).reshape(-1, 4)
        for c in range(0, common.sum(), 2048):
            x, y = (_marks(*a, c) for a in ((m, np.where(common[e], column[e], -1), s, height), (ym, np.where(common[ye], column[ye], -1), ys, width)))
            only_x, only_y, both = (p.ravel().astype(np.int64) for p in (x[1] @ y[0].T, x[0] @ y[1].T, x.sum(axis=0) @ y.sum(axis=0).T))
            counts += np.stack([both - only_x - only_y, only_y, only_x, np.zeros_like(both)], axis=1)
        pair = np.flatnonzero(np.maximum(counts[:, 1], counts[:, 2]) >= least * least - 1e-6)  # z is at most the root of the larger
        counts, (a, b) = counts[pair], np.divmod(pair, width)
        shared, only_a, only_b = counts.sum(axis=1), counts[:, 2], counts[:, 1]
        keep = (shared > 0) & (np.abs(only_a - only_b) >= least * np.sqrt(only_a + only_b) - 1e-6)
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            keep &= ids[low[a + k]] < ids[high[b]]  # the same way round in every share
        out.append(np.stack([ids[low[a + k]], ids[high[b]], shared, only_a, only_b])[:, keep])
    return pd.DataFrame(np.concatenate(out, axis=1).T if out else [], columns=["a", "b", "n_shared", "only_a", "only_b"])


def _marks(model: np.ndarray, column: np.ndarray, solved: np.ndarray, n: int, start: int) -> np.ndarray:
    """Failed and solved examples of ``n`` models, as two matrices of 2048 columns from ``start``."""
    marks, some = np.zeros((2, n, 2048), dtype=np.float32), (column >= start) & (column < start + 2048)
    marks[solved[some], model[some], column[some] - start] = 1
    return marks


def model_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate models that answered different examples: ``strength`` is a model's chance to solve
    an example of average difficulty.

    Model m solves example e with chance 1 / (1 + exp(-(c + a_m - d_e))).  The level c, the
    abilities a and the difficulties d are those that make the answers most likely, less half
    the sum of their squares.  That target has one maximum.  Each step of the search is a
    Spark job in which the tasks find the best difficulties of their own examples, given the
    abilities; so the driver holds one number per model and nothing per example or answer.
    """
    marked = materialize(_marked(spark, data_dir).repartition("example_id").sortWithinPartitions("example_id"))
    counts = marked.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_answers"), F.count_if("correct").alias("n_correct"))
    rows = counts.orderBy("model_id").toPandas()
    ids, n = rows["model_id"].to_numpy(), rows["n_answers"].to_numpy(dtype=np.float64)

    def slope(values: np.ndarray) -> tuple[float, np.ndarray]:
        """The target to minimise and its gradient, for the level and all abilities."""
        parts = marked.mapInPandas(_gains(ids, values), "at int, value double").groupBy("at").agg(F.sum("value")).collect()
        sums = np.zeros(len(ids) + 1)
        for at, value in parts:
            sums[at] = value
        gains = np.concatenate([[sums[:-1].sum()], sums[:-1]])
        return float(values @ values / 2 - sums[-1]), values - gains

    if len(ids):
        best = minimise(slope, np.zeros(len(ids) + 1), 1 / (1 + 0.15 * np.concatenate([[n.sum()], n])))
        rows["strength"] = 1 / (1 + np.exp(-(best[0] + best[1:])))
    else:
        rows["strength"] = []
    return spark.createDataFrame(rows.astype({"strength": "float64"}), "model_id long, n_answers long, n_correct long, strength double")


def _gains(ids: np.ndarray, values: np.ndarray) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per model (by place in ``ids``), its correct answers less those expected; last, the
    likelihood of all answers at the best difficulties."""

    def tally(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, held = np.zeros(len(ids) + 1), None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            whole = rows["example_id"] != rows["example_id"].iloc[-1] if len(rows) else []  # the last may go on
            held = rows[~whole] if len(rows) else None
            sums += _tally(rows[whole], ids, values) if len(rows) else 0
        if held is not None:
            sums += _tally(held, ids, values)
        yield pd.DataFrame({"at": np.arange(len(sums)), "value": sums})

    return tally


def _tally(rows: pd.DataFrame, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    model, example = np.searchsorted(ids, rows["model_id"]), pd.factorize(rows["example_id"])[0]
    correct, able = rows["correct"].to_numpy(dtype=np.float64), values[0] + values[1:][model]
    hard = np.zeros(example.max(initial=-1) + 1)
    for _ in range(100):
        chance = 1 / (1 + np.exp(hard[example] - able))
        pull = np.bincount(example, chance - correct, len(hard)) - hard
        step = np.clip(pull / (1 + np.bincount(example, chance * (1 - chance), len(hard))), -1, 1)
        hard += step
        if np.abs(step).max(initial=0) < 1e-10:
            break
    chance = 1 / (1 + np.exp(hard[example] - able))
    likelihood = -np.logaddexp(0, np.where(correct > 0, -1, 1) * (able - hard[example])).sum() - hard @ hard / 2
    return np.append(np.bincount(model, correct - chance, len(ids)), likelihood)


def minimise(slope: Callable, x: np.ndarray, scale: np.ndarray, tolerance: float = 1e-6, most: int = 200) -> np.ndarray:
    """The minimum of a smooth convex function by the limited-memory BFGS method.

    ``slope`` returns value and gradient; ``scale`` estimates the inverse curvature of each
    coordinate.  Stops when no coordinate would move by more than ``tolerance``.
    """
    value, gradient = slope(x)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(most):
        if np.abs(scale * gradient).max() < tolerance:
            break
        way, seen = gradient.copy(), []
        for s, y in reversed(steps):
            seen.append(s @ way / (s @ y))
            way -= seen[-1] * y
        way *= scale
        for (s, y), a in zip(steps, reversed(seen), strict=True):
            way += (a - y @ way / (s @ y)) * s
        length = 1.0
        while True:
            after, next_gradient = slope(x - length * way)
            if after <= value - 1e-4 * length * (gradient @ way) or length < 1e-6:
                break
            length /= 2
        if (way @ (gradient - next_gradient)) > 0:
            steps = [*steps[-9:], (-length * way, next_gradient - gradient)]
        x, value, gradient = x - length * way, after, next_gradient
    return x
