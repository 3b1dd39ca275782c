"""Text quality by a factorisation machine over words, structure and length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.labelled import fit_labelled
from scorekit.llm.words import plain_words, word_hashes

WORD_SLOTS, BINS = 1 << 14, 8
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:'\"?-()", b"!", b"#$%&*@^~", b"|<>{}[]=/\\_+`"]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slots of the distinct words, their weights, measures of the text's structure)."""
    raw = np.bincount(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    size = max(int(raw.sum()), 1)
    words = plain_words(text)
    lines = (text or "").split("\n")
    slots, counts = np.unique(word_hashes(words) >> np.uint64(50), return_counts=True)
    measures = [raw[list(kind)].sum() / size for kind in _KINDS]
    measures += [
        np.log1p(size), len(words) / size, len(slots) / max(len(words), 1), len(set(lines)) / len(lines), size / len(lines),
    ]
    return slots.astype(np.int32), (np.sqrt(counts) / np.sqrt(max(len(words), 1))).astype(np.float32), np.array(measures, dtype=np.float32)


@dataclass
class QualityModel:
    """A factorisation machine: a weight per feature, and a vector per feature whose products
    weigh the pairs."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def rows(self, texts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers, values and the first position of each text.  Each measure counts
        as one feature, for the range of values that it falls into."""
        own = np.array([m for _, _, m in texts])
        ranges = (own[:, :, None] > self.edges[None]).sum(axis=2) + np.arange(own.shape[1]) * BINS + WORD_SLOTS
        at = np.concatenate([x for (s, _, _), r in zip(texts, ranges, strict=True) for x in (s, r)]).astype(np.int64)
        value = np.concatenate([x for _, v, m in texts for x in (v, np.full(len(m), 0.3, np.float32))])
        sizes = np.array([len(s) + own.shape[1] for s, _, _ in texts])
        return at, value, np.cumsum(sizes) - sizes

    def totals(self, at: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score before the sigmoid, and the sums of vectors.  All pairs are weighed in linear
        time: the sum over pairs is half of (square of the sum - sum of the squares)."""
        part = self.vectors[at] * value[:, None]
        sums = np.add.reduceat(part, starts)
        pairs = (sums**2).sum(axis=1) - np.add.reduceat((part**2).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[at] * value, starts) + pairs / 2, sums

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = [1 / (1 + np.exp(-self.totals(*self.rows([features(t) for t in texts[k : k + 256]]))[0])) for k in range(0, len(texts), 256)]
        return np.concatenate(out).astype(np.float64) if out else np.empty(0)

    def column(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; NULL and empty texts are scored alike."""

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.scores(texts.tolist()))

        return score(text)


def train_quality(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", limit: int = 8_000) -> QualityModel:
    """Fit the machine on at most ``limit`` labelled documents for which ``learn`` holds.

    Without labels of both kinds every text scores 0.5.
    """
    fit = lambda sample: fit_quality(
        [tuple(map(np.asarray, t)) for t in zip(sample["slots"], sample["counts"], sample["measures"], strict=True)], sample["y"].to_numpy(dtype=np.float64)
    )
    return fit_labelled(docs, labels, label, learn, limit, features, "slots array<int>, counts array<float>, measures array<float>", fit)


def fit_quality(texts: list[tuple], y: np.ndarray, factors: int = 6, steps: int = 450, batch: int = 128, step: float = 0.02) -> QualityModel:
    """Train with Adam in ``steps`` mini-batches; the same rows give the same model."""
    draw = np.random.default_rng(5)
    measures = len(features("")[2])
    size = WORD_SLOTS + measures * BINS
    model = QualityModel(np.zeros((measures, BINS - 1)), 0.0, np.zeros(size, np.float32), np.zeros((size, factors), np.float32))
    if len(set(y.tolist())) < 2:
        return model
    model.edges = np.quantile(np.array([m for _, _, m in texts]), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    model.bias = float(np.log(y.mean() / (1 - y.mean())))
    model.vectors = draw.normal(0, 0.05, (size, factors)).astype(np.float32)
    params = np.concatenate([model.weights[:, None], model.vectors], axis=1)
    mean, square, t = np.zeros_like(params), np.zeros_like(params), 0
    while t < steps:
        order = draw.permutation(len(y))
        for k in range(0, len(y), batch):
            rows = order[k : k + batch]
            at, value, starts = model.rows([texts[r] for r in rows])
            total, sums = model.totals(at, value, starts)
            miss = ((1 / (1 + np.exp(-total)) - y[rows]) / len(rows)).astype(np.float32)
            of = np.repeat(np.arange(len(rows)), np.diff([*starts, len(at)]))
            each = miss[of] * value
            slope = 1e-5 * params
            slope[:, 0] += np.bincount(at, weights=each, minlength=size)
            pull = each[:, None] * (sums[of] - model.vectors[at] * value[:, None])
            for f in range(factors):
                slope[:, f + 1] += np.bincount(at, weights=pull[:, f], minlength=size)
            t += 1
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            params -= step * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
            model.weights, model.vectors = params[:, 0], params[:, 1:]
            model.bias -= step * float(miss.sum())
    return model
