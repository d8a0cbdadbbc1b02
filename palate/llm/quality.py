"""Quality classifier: naive Bayes support vectors.

Indicators of n-grams are scaled by how much more often good texts have them
than bad ones (the log-count ratio of naive Bayes), and a linear model with
hinge loss is fitted to them by dual coordinate descent.  The n-grams are
those of word shapes, so that the model judges form (symbols, capitals,
tables, endless repeats) rather than topic or language.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame

from palate.llm.labelled import Indicators, LinearModel, base_rate, indicators, labelled_texts

SHAPES = bytes.maketrans(bytes(range(256)), bytes(
    ord("A") if chr(b).isupper() and b < 128 else ord("0") if chr(b).isdigit() and b < 128
    else ord("a") if b >= 128 or chr(b).isalpha() else b for b in range(256)))
RUN = re.compile(rb"([aA0])\1+")


def features(text: str) -> set[str]:
    """N-grams of one to three word shapes.

    A shape keeps punctuation and writes runs of small letters, capitals and
    digits as a, A and 0; ``=`` marks a word that repeats the one before it.
    """
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    shapes = RUN.sub(rb"\1", raw.translate(SHAPES)).split()
    shapes = [b"=" + shape if same else shape for shape, same in zip(shapes, [False, *map(eq, words, words[1:])])]
    grams = {*zip(shapes), *zip(shapes, shapes[1:]), *zip(shapes, shapes[1:], shapes[2:])}
    return {b" ".join(gram).decode("latin-1") for gram in grams}


def log_count_ratios(data: Indicators, smoothing: float = 1.0) -> np.ndarray:
    """Per feature: log of its share of all features in texts with label 1 over that in the others."""
    good = data.transposed_times(data.labels) + smoothing
    bad = data.transposed_times(1 - data.labels) + smoothing
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def dual_coordinate_descent(data: Indicators, scale: np.ndarray, fitted: np.ndarray, cost: float, passes: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of least |w|^2 / 2 + cost x sum of hinge losses over the rows in ``fitted``."""
    starts = np.searchsorted(data.rows, np.arange(len(data.labels) + 1))
    signs = 2 * data.labels - 1
    lengths = np.bincount(data.rows, scale[data.columns] ** 2, len(data.labels)) + 1  # 1 for the bias
    weights, bias, held = np.zeros(len(data.names)), 0.0, np.zeros(len(data.labels))
    rng = np.random.default_rng(3)
    for _ in range(passes):
        most = 0.0
        for row in rng.permutation(fitted):
            columns = data.columns[starts[row]:starts[row + 1]]
            values = scale[columns]
            slope = signs[row] * (weights[columns] @ values + bias) - 1
            new = min(max(held[row] - slope / lengths[row], 0.0), cost)
            if (step := (new - held[row]) * signs[row]):
                weights[columns] += step * values
                bias += step
                held[row] = new
                most = max(most, abs(step))
        if most < 1e-3 * cost:
            break
    return weights, bias


def calibrate(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into log-odds, by Newton steps with a weak pull to slope 1."""
    a, b = 1.0, base_rate(labels) if len(labels) else 0.0
    x = np.column_stack([margins, np.ones(len(margins))])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ [a, b], -30, 30)))
        slope = x.T @ (p - labels) + [0.1 * (a - 1), 0.01 * b]
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.01]), slope)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return max(a, 1e-3), b


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", max_rows: int = 10_000,
                  max_features: int = 20_000, cost: float = 0.1) -> LinearModel:
    """Fit on up to ``max_rows`` labelled documents for which ``usable`` holds.

    A fifth of them sets the scale of probabilities.  ``model.score("text")``
    is a column for any table.  Without labelled rows the score is the same for all texts.
    Null texts count as empty, repeated documents as texts of their own;
    columns other than the key, the text and the label are ignored.
    """
    data = indicators(labelled_texts(docs, labels, label, usable, max_rows), features, max_features)
    if len(set(data.labels)) < 2:
        return LinearModel(features, {}, base_rate(data.labels))
    scale = log_count_ratios(data)
    turn = np.arange(len(data.labels)) % 5
    weights, bias = dual_coordinate_descent(data, scale, np.flatnonzero(turn > 0), cost)
    weights = weights * scale
    slope, offset = calibrate((data.times(weights) + bias)[turn == 0], data.labels[turn == 0])
    return LinearModel(features, dict(zip(data.names, (slope * weights).tolist())), slope * bias + offset)
