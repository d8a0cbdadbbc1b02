"""Latent topics against a dense SVD of the same matrix."""

from __future__ import annotations

import numpy as np
import pytest

from palate.operators.latent import latent_topics


def test_singular_values_and_coordinates_match_dense_svd(spark):
    rng = np.random.default_rng(7)
    # A made-up 40 x 25 sparse matrix with a clear low-rank part.
    base = rng.random((40, 3)) @ rng.random((3, 25)) * 5
    noise = rng.random((40, 25))
    dense = np.where(rng.random((40, 25)) < 0.6, base + noise, 0.0)
    rows = [(f"d{i:02d}", f"t{j:02d}", float(dense[i, j]))
            for i in range(40) for j in range(25) if dense[i, j] != 0]
    df = spark.createDataFrame(rows, "doc_id string, term string, weight double")
    topics, strengths = latent_topics(df, "doc_id", k=4, iterations=6)
    got_s = [r.singular_value for r in strengths.orderBy("topic").collect()]
    u, s, _ = np.linalg.svd(dense, full_matrices=False)
    assert got_s[:2] == pytest.approx(s[:2], rel=1e-3)
    coords = np.zeros((40, 4))
    for r in topics.collect():
        coords[int(r.doc_id[1:]), r.topic] = r.value
    for j in range(2):
        expected = u[:, j] * s[j]
        sign = np.sign(coords[:, j] @ expected)
        assert np.allclose(sign * coords[:, j], expected, atol=1e-2 * s[j])


def test_fewer_documents_than_topics(spark):
    df = spark.createDataFrame([("a", "x", 3.0), ("a", "y", 4.0), ("b", "z", 2.0)], "doc_id string, term string, weight double")
    topics, strengths = latent_topics(df, "doc_id", k=6)
    assert [r.singular_value for r in strengths.orderBy("topic").collect()] == pytest.approx([5, 2])
    assert topics.count() == 4
