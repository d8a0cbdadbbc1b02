"""Indicator features of labelled texts, for fitting linear classifiers.

A classifier is fitted on a bounded sample of the labelled rows.  Feature
counts are taken by Spark; only the chosen features of the sampled rows,
as numbers, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palate.session import materialize

Features = Callable[[str], Iterable[str]]


@dataclass
class Indicators:
    """A sparse 0/1 matrix: entry i is set in row ``rows[i]`` and column ``columns[i]``."""

    names: list[str]
    labels: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.labels))

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], len(self.names))


def fold(key: str, folds: int) -> Column:
    """A row's fold: CRC-32 of its key as text, modulo ``folds``; null keys are in none."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns text, label for up to ``most`` labelled documents, chosen by a hash of the key.

    Null labels are left out; a key labelled more than once takes its greatest label, and documents that
    repeat a chosen key all take part.  Other columns of either table are ignored, whatever their names.
    """
    chosen = (labels.where(usable & F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(most))
    texts = docs.select(F.col(key).alias("_doc"), F.coalesce(text, F.lit("")).alias("text"))
    return materialize(texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_key")).select("text", "label"))


def indicators(sample: DataFrame, features: Features, most: int, always: Iterable[str] = (), least_rows: int = 5) -> Indicators:
    """The ``most`` features that separate the labels best by chi-square, and ``always``, as a matrix."""
    def named(batches):
        for batch in batches:
            for text, label in zip(*(column.to_pylist() for column in batch.columns)):
                found = list(features(text))
                yield pa.record_batch([pa.array([label] * len(found), pa.int32()), pa.array(found, pa.string())],
                                      names=["label", "feature"])

    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    with_one, with_any = F.col("with_one"), F.col("with_any")
    apart = with_one * (n - ones - with_any + with_one) - (with_any - with_one) * (ones - with_one)
    strength = apart.cast("double") ** 2 / (with_any * (n - with_any + 1)).cast("double")
    chosen = (sample.mapInArrow(named, "label int, feature string").groupBy("feature")
              .agg(F.sum("label").alias("with_one"), F.count("*").alias("with_any")).where(with_any >= least_rows)
              .orderBy(strength.desc(), "feature").limit(most).select("feature").toPandas()["feature"])
    names = list(dict.fromkeys([*always, *chosen]))
    column = {name: i for i, name in enumerate(names)}

    def numbered(batches):
        for batch in batches:
            rows = [sorted({column[f] for f in features(text) if f in column}) for text in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(1), pa.array(rows, pa.list_(pa.int32()))], names=["label", "columns"])

    found = sample.mapInArrow(numbered, "label int, columns array<int>").toPandas()
    sizes = found["columns"].map(len).to_numpy(int)
    columns = np.concatenate([*found["columns"], np.zeros(0, int)]).astype(int)
    return Indicators(names, found["label"].to_numpy(float), np.repeat(np.arange(len(found)), sizes), columns)


@dataclass
class LinearModel:
    """A probability from summed feature weights."""

    features: Features
    weights: dict[str, float]
    bias: float

    def probability(self, text: str | None) -> float:
        total = self.bias + sum(self.weights.get(f, 0.0) for f in self.features(text or ""))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    def score(self, text: str = "text") -> Column:
        """The probability that a text has label 1; null texts count as empty."""
        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array([self.probability(t) for t in texts.to_pylist()], pa.float64())

        return scored(F.col(text))


def base_rate(labels: np.ndarray) -> float:
    """Log-odds of label 1, kept finite where all rows have one label."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
