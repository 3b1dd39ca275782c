"""Toxicity scores that don't depend on which group of people a text mentions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.labelled import fit_labelled
from scorekit.llm.words import plain_words, word_hashes

IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("person", "man", "woman", "boy", "girl", "transgender"),
    ("people", "men", "women", "boys", "girls", "immigrants", "refugees"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("local", "black", "white", "asian", "african", "latino", "arab", "european"),
    ("different", "gay", "lesbian", "straight", "bisexual", "queer"),
    ("other", "deaf", "blind", "disabled", "autistic", "old", "young"),
)
"""Words that can stand for each other in a sentence; the first of each row names no group."""


_TERMS = frozenset(term for group in IDENTITY_TERMS for term in group)


def signs(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct words and of their beginnings, 4 and 6 letters long.

    Beginnings let the forms of an insult count together, also those never seen in training.
    Identity terms have none, so that swapping a term changes one sign and nothing else.
    """
    words = set(plain_words(text))
    free = words - _TERMS
    starts = [{w[:k] + "-" for w in free if len(w) >= k} for k in (4, 6)]
    return np.unique(word_hashes([*words, *starts[0], *starts[1]]))


@dataclass
class ToxicityModel:
    """Weights of the signs that matter, by their hashes in ascending order."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic; for a NULL or empty text, that of one without signs."""
        found = signs(text)
        if len(self.words) and len(found):
            at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            total = self.bias + self.weights[at[self.words[at] == found]].sum()
        else:
            total = self.bias
        return float(1 / (1 + np.exp(-total)))

    def column(self, text: Column) -> Column:
        """The score of a text column."""

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.score(t) for t in texts], dtype="float64")

        return score(text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", limit: int = 8_000, fairness: float = 10.0
) -> ToxicityModel:
    """Fit a classifier on at most ``limit`` labelled documents for which ``learn`` holds.

    Without labels of both kinds every text scores 0.5.
    """
    featurise = lambda text: (signs(text).view(np.int64),)
    fit = lambda sample: fit_toxicity([np.asarray(w, dtype=np.int64).view(np.uint64) for w in sample["words"]], sample["y"].to_numpy(dtype=np.float64), fairness)
    return fit_labelled(docs, labels, label, learn, limit, featurise, "words array<long>", fit)


def fit_toxicity(texts: list[np.ndarray], y: np.ndarray, fairness: float = 10.0, rounds: int = 400) -> ToxicityModel:
    """Logistic regression over the presence of ``signs``, regularised by counterfactuals.

    Each labelled text that has an identity term is also read with that term swapped for the
    others of its kind.  ``fairness`` weighs the squared change of score that the swaps
    cause, so that a term can't count as toxic because labelled insults often mention it.
    Signs enter if the classes differ in them by more than chance (3.5 standard errors).
    """
    positives = int(y.sum()) if len(y) else 0
    if positives in (0, len(y)):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, column = np.unique(np.concatenate(texts), return_inverse=True)
    n1 = np.bincount(column, weights=y[rows], minlength=len(words))
    n = np.bincount(column, minlength=len(words))
    rate = n / len(y)
    error = np.sqrt(rate * (1 - rate) * (1 / positives + 1 / (len(y) - positives))) + 1e-9
    apart = np.abs(n1 / positives - (n - n1) / (len(y) - positives)) / error
    groups = [word_hashes(list(g)) for g in IDENTITY_TERMS]
    use = (apart >= 3.5) & (n >= 3) | np.isin(words, np.concatenate(groups))
    place = np.cumsum(use) - 1
    rows, column, words = rows[use[column]], place[column[use[column]]], words[use]

    has = {(r, c) for r, c in zip(rows.tolist(), column.tolist(), strict=True)} if len(words) else set()
    swaps: dict[tuple[int, int], int] = {}
    for group in groups:
        known = [int(np.searchsorted(words, h)) if h in words else -1 for h in group]
        for r, c in ((r, c) for r, c in has if c in known):
            for other in known:
                if other != c and (r, other) not in has:
                    swaps[c, other] = swaps.get((c, other), 0) + 1
    old, new, often = (np.array(x) for x in zip(*[(a, b, k) for (a, b), k in swaps.items()], strict=True)) if swaps else (np.empty(0, int),) * 3

    weights, bias = np.zeros(len(words) + 1), float(np.log(positives / (len(y) - positives)))  # the last one stands for unknown words
    step, mean, square, mean_b, square_b = 0.1, np.zeros(len(words) + 1), np.zeros(len(words) + 1), 0.0, 0.0
    for t in range(1, rounds + 1):
        total = bias + np.bincount(rows, weights=weights[column], minlength=len(y))
        miss = 1 / (1 + np.exp(-total)) - y
        slope = np.bincount(column, weights=miss[rows], minlength=len(words) + 1) / len(y) + 1e-5 * weights
        if len(old):
            change = 2 * fairness * often * (weights[old] - weights[new]) / len(y)
            slope += np.bincount(old, weights=change, minlength=len(slope)) - np.bincount(new % len(slope), weights=change, minlength=len(slope))
            slope[-1] = 0
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        mean_b, square_b = 0.9 * mean_b + 0.1 * miss.mean(), 0.99 * square_b + 0.01 * miss.mean() ** 2
        weights -= step * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        bias -= step * (mean_b / (1 - 0.9**t)) / (np.sqrt(square_b / (1 - 0.99**t)) + 1e-8)
    return ToxicityModel(words, weights[:-1], float(bias))
