"""TF-IDF weighting, cosine scoring, best match and ranking.

Profiles and weights are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from palate.operators import similarity, vectors
from palate.operators.similarity import rare_parts, self_cosine_pairs, similar_pairs
from palate.operators.vectors import l2_normalize
from palate.plans.recommend import Side, user_business_scores

USERS = {"u1": "pizza pizza pasta good", "u2": "sushi ramen good",
         "u3": "pizza sushi sushi good", "u4": "taco good"}
BUSINESSES = {"b1": "pizza pasta pasta good", "b2": "sushi ramen good",
              "b3": "pizza sushi burger good", "b4": "burger good"}


def _side(spark, profiles: dict, key: str) -> Side:
    docs = spark.createDataFrame([(k, v) for k, v in profiles.items()], f"{key} string, reviews string")
    return Side(key, docs.select(key), vectors.term_frequency(docs, key))


def _scores(spark, scope):
    u, b = _side(spark, USERS, "user_id"), _side(spark, BUSINESSES, "business_id")
    return {(r.user_id, r.business_id): r.score
            for r in user_business_scores(u, b, idf_scope=scope).collect()}


def test_side_idf_scores_match_worked_example(spark):
    s = _scores(spark, "side")
    assert s == pytest.approx({("u1", "b1"): 1.0, ("u1", "b3"): 0.57735, ("u2", "b2"): 1.0,
                               ("u2", "b3"): 0.57735, ("u3", "b1"): 0.447214,
                               ("u3", "b2"): 0.894427, ("u3", "b3"): 0.774597}, abs=1e-6)


def test_joint_idf_changes_the_winner(spark):
    s = _scores(spark, "joint")
    assert s[("u1", "b1")] == pytest.approx(0.848404, abs=1e-6)
    assert s[("u3", "b3")] == pytest.approx(0.572421, abs=1e-6)
    assert s[("u3", "b2")] == pytest.approx(0.421946, abs=1e-6)
    side_best = similarity.best_per_key(
        spark.createDataFrame([(k[0], k[1], v) for k, v in _scores(spark, "side").items()],
                              "user_id string, business_id string, score double"),
        "user_id", "business_id")
    joint_best = similarity.best_per_key(
        spark.createDataFrame([(k[0], k[1], v) for k, v in s.items()],
                              "user_id string, business_id string, score double"),
        "user_id", "business_id")
    assert {r.user_id: r.business_id for r in side_best.collect()}["u3"] == "b2"
    assert {r.user_id: r.business_id for r in joint_best.collect()}["u3"] == "b3"
    assert "u4" not in {r.user_id for r in joint_best.collect()}


def test_best_match_ties_go_to_lowest_id(spark):
    scores = spark.createDataFrame([("u", "b9", 0.5), ("u", "b2", 0.5), ("u", "b5", 0.4)],
                                   "user_id string, business_id string, score double")
    best = similarity.best_per_key(scores, "user_id", "business_id").collect()
    assert [(r.business_id, r.score) for r in best] == [("b2", 0.5)]


def test_top_k_ranks(spark):
    scores = spark.createDataFrame([("u", f"b{i}", s) for i, s in enumerate([0.1, 0.9, 0.9, 0.5])],
                                   "user_id string, business_id string, score double")
    top = similarity.top_k_per_key(scores, "user_id", "business_id", 3).orderBy("rank").collect()
    assert [(r.rank, r.business_id) for r in top] == [(1, "b1"), (2, "b2"), (3, "b3")]


def _random_weights(rng, n_docs, n_terms, prefix):
    rows = []
    for d in range(n_docs):
        for t in rng.choice(n_terms, size=rng.integers(1, 8), replace=False):
            rows.append((f"{prefix}{d}", f"t{t}", float(rng.integers(1, 5))))
    # a hot term carried by every document
    rows += [(f"{prefix}{d}", "hot", 1.0) for d in range(n_docs)]
    return rows


def _dense(rows, docs, terms):
    m = np.zeros((len(docs), len(terms)))
    for d, t, w in rows:
        m[docs.index(d), terms.index(t)] = w
    return m / np.linalg.norm(m, axis=1, keepdims=True)


@pytest.mark.parametrize("pairs_per_task", [1, 7, 1_000_000])
def test_cosine_pairs_match_dense_computation_with_and_without_grid(spark, pairs_per_task):
    rng = np.random.default_rng(3)
    lrows, rrows = _random_weights(rng, 12, 15, "u"), _random_weights(rng, 9, 15, "b")
    left = spark.createDataFrame(lrows, "user_id string, term string, weight double")
    right = spark.createDataFrame(rrows, "business_id string, term string, weight double")
    got = {(r.user_id, r.business_id): r.score for r in
           similarity.cosine_pairs(left, right, "user_id", "business_id", pairs_per_task).collect()}
    terms = sorted({t for _, t, _ in lrows + rrows})
    ld, rd = sorted({d for d, _, _ in lrows}), sorted({d for d, _, _ in rrows})
    dense = _dense(lrows, ld, terms) @ _dense(rrows, rd, terms).T
    expected = {(ld[i], rd[j]): round(dense[i, j], 6) for i in range(len(ld)) for j in range(len(rd))
                if round(dense[i, j], 6) > 0}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], abs_tol=2e-6) for k in got)


def test_self_pairs_emit_each_unordered_pair_once(spark):
    rng = np.random.default_rng(5)
    rows = _random_weights(rng, 10, 6, "d")
    docs = spark.createDataFrame(rows, "id string, term string, weight double")
    pairs = similarity.self_cosine_pairs(docs, ["id"], pairs_per_task=3).collect()
    keys = [(r.id, r.r_id) for r in pairs]
    assert len(keys) == len(set(keys)) == 45
    assert all(a < b for a, b in keys)
    assert all(0 < r.score <= 1 for r in pairs)


def test_idf_counts_empty_profiles_and_zeroes_rare_terms(spark):
    docs = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    tf = spark.createDataFrame([("a", "x", 2), ("b", "x", 1), ("a", "y", 1)],
                               "id string, term string, tf long")
    got = {r.term: (r.df, r.idf) for r in vectors.fit_idf(tf, docs, "id").collect()}
    assert got["x"] == (2, pytest.approx(math.log(4 / 3)))
    assert got["y"] == (1, 0.0)
    weights = {(r.id, r.term): r.weight for r in
               vectors.tfidf(tf, vectors.fit_idf(tf, docs, "id"), "id").collect()}
    assert weights == {("a", "x"): pytest.approx(2 * math.log(4 / 3)),
                       ("b", "x"): pytest.approx(math.log(4 / 3))}


def test_hashed_buckets_match_ml_hashing_tf(spark):
    from pyspark.ml.feature import HashingTF
    words = ["pizza", "a", "ab", "abc", "abcd", "abcde", "café", "zzzzzzzzz", ""]
    tf = spark.createDataFrame([("d", w, 1) for w in words], "id string, term string, tf long")
    got = {r.bucket for r in vectors.hashed_term_frequency(tf, "id", 1 << 20).collect()}
    arrays = spark.createDataFrame([([w],) for w in words], "terms array<string>")
    vecs = HashingTF(inputCol="terms", outputCol="v", numFeatures=1 << 20).transform(arrays)
    expected = {int(r.v.indices[0]) for r in vecs.collect()}
    assert got == expected


def test_threshold_leaves_out_pairs_that_cannot_reach_it(spark):
    """Documents share common words; only few are near copies.  Weights are made up."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(120):
        rows += [(f"d{i:03}", f"common{j}", float(rng.uniform(0.5, 1.0))) for j in range(12)]
        rows += [(f"d{i:03}", f"rare{i // 3}_{j}", float(rng.uniform(0.6, 1.2))) for j in range(10)]
    docs = spark.createDataFrame(rows, "id string, term string, weight double")
    everything = self_cosine_pairs(docs, ["id"])
    for threshold in (0.95, 0.8, 0.2, 0.0):
        assert sorted(map(tuple, similar_pairs(docs, ["id"], threshold).collect())) == sorted(map(tuple, everything.where(F.col("score") >= threshold).collect()))

    def products(weights):
        return sum(r["count"] ** 2 for r in weights.groupBy("term").count().collect())

    assert products(rare_parts(l2_normalize(docs, "id"), ["id"], 0.8)) < 0.1 * products(docs)
