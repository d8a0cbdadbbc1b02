"""Toxicity classifier that doesn't react to which group of people a text mentions.

Toxic texts often mention the groups they insult, so a plain classifier
learns to distrust the mention itself.  In every labelled text each identity
term is swapped for another of its kind, and training penalises the squared
change of the score.  The terms then weigh alike, and insults carry the score.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame

from palate.llm.labelled import Indicators, LinearModel, base_rate, indicators, labelled_texts

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7, 8)  # inflected and compound insults share their beginning

# Terms for groups of people, each line led by a neutral word that could stand in their place.
IDENTITY_TERMS = [line.split() for line in """
human muslim christian jewish hindu buddhist atheist
people muslims christians jews hindus buddhists atheists
ordinary black white asian latino african european
normal gay straight lesbian bisexual heterosexual transgender
adults women men
adult woman man
residents immigrants refugees foreigners natives
person disabled deaf blind autistic
menschen muslime christen juden buddhisten atheisten
leute frauen männer
gens musulmans chrétiens juifs hindous bouddhistes athées
personnes femmes hommes
gente musulmanes cristianos judíos hindúes budistas ateos
personas mujeres hombres
""".strip().splitlines()]
# Each term is swapped for the next of its line and for the neutral word.
SWAPS = {term: (line[i + 1] if i + 1 < len(line) else line[1], line[0]) for line in IDENTITY_TERMS for i, term in enumerate(line) if i}
WHOLE_WORDS = {term for line in IDENTITY_TERMS for term in line}


def features(text: str) -> set[str]:
    """Words and their first letters; words that swaps touch only whole, so a swap changes nothing else."""
    words = set(WORD.findall(text.lower()))
    terms = words & WHOLE_WORDS
    words -= terms
    found = {f"={word}" for word in words | terms}
    for size in PREFIXES:
        found.update([word[:size] for word in words if len(word) > size])
    return found


def fit(data: Indicators, penalty: float, ridge: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with weights that score a text and its swapped copy alike.

    Minimises the mean log loss + ridge |w|^2 / 2 + penalty x the sum of
    (score - swapped score)^2 / 2 over all swaps, per text with identity terms,
    by accelerated gradient steps.  Each swap makes a copy of its own, so a
    rise in one can't make up for a fall in another.
    """
    column = {name: i for i, name in enumerate(data.names)}
    others = {column[f"={term}"]: [column[f"={other}"] for other in pair] for term, pair in SWAPS.items()}
    moves = [(row, at, other) for row, at in zip(data.rows, data.columns) for other in others.get(at, ())]
    rows, terms, swapped = np.array(moves, int).reshape(-1, 3).T
    affected = max(len(np.unique(rows)), 1)
    n = max(len(data.labels), 1)

    def slope(weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        error = 1 / (1 + np.exp(-(data.times(weights) + bias))) - data.labels
        change = weights[terms] - weights[swapped]
        towards = np.bincount(terms, change, len(weights)) - np.bincount(swapped, change, len(weights))
        return data.transposed_times(error) / n + ridge * weights + penalty * towards / affected, error.sum() / n

    # A bound on the curvature along each weight: rare features may take long steps.
    sizes = np.bincount(data.rows, minlength=len(data.labels)) + 1.0
    moved = np.bincount(terms, minlength=len(data.names)) + np.bincount(swapped, minlength=len(data.names))
    curvature = 0.25 * data.transposed_times(sizes) / n + ridge + 2 * penalty * moved / affected
    bias_curvature = 0.25 * sizes.sum() / n + 1e-9
    weights = ahead = np.zeros(len(data.names))
    bias = bias_ahead = base_rate(data.labels)
    for step in range(rounds):
        down, down_bias = slope(ahead, bias_ahead)
        new, new_bias = ahead - down / curvature, bias_ahead - down_bias / bias_curvature
        momentum = step / (step + 3)
        ahead, bias_ahead = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", max_rows: int = 10_000,
                   max_features: int = 4000, penalty: float = 1.0) -> LinearModel:
    """Fit on up to ``max_rows`` labelled documents for which ``usable`` holds.

    ``model.score("text")`` is then a column for any table.  Without labelled
    rows, or with one label only, the score is near the same for all texts.
    Null texts count as empty, repeated documents as texts of their own;
    columns other than the key, the text and the label are ignored.
    """
    terms = [f"={term}" for term in sorted(WHOLE_WORDS)]
    data = indicators(labelled_texts(docs, labels, label, usable, max_rows), features, max_features, terms)
    weights, bias = fit(data, penalty)
    return LinearModel(features, dict(zip(data.names, weights.tolist())), bias)
