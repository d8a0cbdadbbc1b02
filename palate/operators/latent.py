"""Latent semantic analysis of sparse TF-IDF vectors by randomized subspace iteration.

The documents-by-terms matrix stays a distributed table of (doc, term,
weight) rows.  A block of k dense columns is multiplied through it with a
join on the term (or the document) and a grouped sum, and re-orthonormalised
with a Cholesky factor of its k x k Gram matrix.  Only k x k matrices are
brought to the driver, whatever the number of documents or terms.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.session import materialize


def _cols(k: int) -> list[str]:
    return [f"c{j}" for j in range(k)]


def _gaussian(term_col, j: int, seed: int):
    u1 = (F.pmod(F.xxhash64(F.lit(seed), F.lit(j), F.lit(1), term_col), F.lit(1 << 31)) + 1) / float(1 << 31)
    u2 = F.pmod(F.xxhash64(F.lit(seed), F.lit(j), F.lit(2), term_col), F.lit(1 << 31)) / float(1 << 31)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * np.pi * u2)


def _multiply(matrix: DataFrame, block: DataFrame, by: str, out: str, k: int) -> DataFrame:
    """Rows of ``matrix`` (doc, term, weight) times a block keyed by ``by``; grouped by ``out``."""
    joined = matrix.join(block, by)
    return joined.groupBy(out).agg(*[F.sum(F.col("weight") * F.col(c)).alias(c) for c in _cols(k)])


def _gram(block: DataFrame, k: int) -> np.ndarray:
    cols = _cols(k)
    sums = block.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}")
                       for i, a in enumerate(cols) for b in cols[i:]]).first()
    g = np.zeros((k, k))
    for i, a in enumerate(cols):
        for j in range(i, k):
            g[i, j] = g[j, i] = sums[f"{a}_{cols[j]}"] or 0.0
    return g


def _apply(block: DataFrame, key: str, m: np.ndarray, k: int) -> DataFrame:
    """block[key, c0..] @ m as new c0.. columns (m is a small k x k matrix)."""
    cols = _cols(k)
    new = [sum((F.col(cols[i]) * float(m[i, j]) for i in range(k)), F.lit(0.0)).alias(cols[j])
           for j in range(k)]
    return block.select(key, *new)


def _orthonormalize(block: DataFrame, key: str, k: int) -> DataFrame:
    """Columns of equal span that are orthonormal; directions that others already span become 0."""
    block = materialize(block)
    values, vectors = np.linalg.eigh(_gram(block, k))
    real = values > 1e-12 * values.max()
    return materialize(_apply(block, key, vectors * np.where(real, 1 / np.sqrt(np.where(real, values, 1.0)), 0.0), k))


def latent_topics(weights: DataFrame, doc: str, k: int = 10, iterations: int = 3,
                  seed: int = 5, spare: int = 8) -> tuple[DataFrame, DataFrame]:
    """Top-k singular directions of the weight matrix.

    Returns (doc_topics, strengths): doc_topics has one row per (doc, topic)
    with the document's coordinate ``value`` (left singular vector times the
    singular value); strengths has (topic, singular_value).  A matrix of
    lower rank than k has as many topics as its rank.  ``spare`` more directions
    are followed than returned, without which the last topics converge slowly.
    """
    width = k + spare
    a = materialize(weights.select(F.col(doc).alias("doc"), "term", "weight"))
    omega = (a.select("term").distinct()
             .select("term", *[_gaussian(F.col("term"), j, seed).alias(c)
                               for j, c in enumerate(_cols(width))]))
    q = _orthonormalize(_multiply(a, omega, "term", "doc", width), "doc", width)
    for _ in range(iterations):
        z = _orthonormalize(_multiply(a, q, "doc", "term", width), "term", width)
        q = _orthonormalize(_multiply(a, z, "term", "doc", width), "doc", width)
    # B = Q^T A (k x terms); B B^T is k x k, and its eigenvectors rotate Q
    # into the left singular vectors.
    bt = _multiply(a, q, "doc", "term", width)
    eigval, eigvec = np.linalg.eigh(_gram(bt, width))
    order = np.argsort(eigval)[::-1]
    sing = np.sqrt(np.clip(eigval[order], 0.0, None))
    found = min(k, max(1, int((sing > 1e-6 * sing.max()).sum())))
    rotate = eigvec[:, order] * sing[None, :]
    coords = _apply(q, "doc", rotate, width)
    topics = coords.select(F.col("doc").alias(doc), F.explode(F.array(*[
        F.struct(F.lit(j).alias("topic"), F.col(c).alias("value")) for j, c in enumerate(_cols(found))]))
        .alias("t")).select(doc, F.col("t.topic").alias("topic"), F.col("t.value").alias("value"))
    spark = weights.sparkSession
    strengths = spark.createDataFrame([(int(j), float(s)) for j, s in enumerate(sing[:found])],
                                      "topic int, singular_value double")
    return topics, strengths
