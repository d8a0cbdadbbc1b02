"""Rating shifts, digests and ratings learned from words, against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from palate.operators.digests import choose_quotes
from palate.operators.ratings import held_out_error, learn_ratings
from palate.operators.shifts import rating_shifts
from palate.plans import catalog
from tests.conftest import data


def test_shift_is_found_where_ratings_change(spark):
    start, rows = dt.datetime(2014, 1, 20), []
    rows += [("falls", start + dt.timedelta(days=9 * (i // 2)), 5.0 if i < 26 else 2.0 + i % 2) for i in range(50)]
    rows += [("same", start + dt.timedelta(days=i), 3.7) for i in range(24)]
    rows += [("once", start, float(1 + i % 5)) for i in range(40)] + [("few", start + dt.timedelta(days=i), 1.0) for i in range(19)]
    rows += [("few", None, 5.0)]
    found = {r.business_id: r for r in rating_shifts(spark.createDataFrame(rows, "business_id string, date timestamp_ntz, stars double")).collect()}
    assert set(found) == {"falls", "same"}
    falls = found["falls"]
    assert (falls.since, falls.n_before, falls.mean_before, falls.n_after, falls.mean_after) == (start + dt.timedelta(days=117), 26, 5.0, 24, 2.5)
    values = np.array([s for b, _, s in rows if b == "falls"])
    assert falls.explained == pytest.approx(1 - 24 * 0.25 / (50 * values.var()), abs=1e-6)
    assert found["same"].explained == 0 and found["same"].since == start + dt.timedelta(days=10)


def test_quotes_equal_a_plain_greedy_choice(spark):
    rng = np.random.default_rng(4)
    weights = {(f"b{b}", f"t{t}"): round(float(rng.integers(0, 9)) / 4, 2) for b in range(6) for t in range(20) if rng.random() < 0.8}
    reviews = {(f"b{b}", f"r{b}{i:02}"): {f"t{t}" for t in rng.integers(0, 24, rng.integers(1, 8))} for b in range(7) for i in range(b * 2)}
    expected = set()
    for business in {b for b, _ in reviews}:
        quoted = set()
        for rank in (1, 2, 3):
            gains = [(-sum(weights.get((b, t), 0) for t in terms - quoted), r) for (b, r), terms in reviews.items() if b == business]
            loss, review = min(gains)
            if not loss:
                break
            expected.add((business, rank, review, -loss))
            quoted |= reviews[business, review]
    words = spark.createDataFrame([(*key, t) for key, terms in reviews.items() for t in terms], "business_id string, review_id string, term string")
    weighted = spark.createDataFrame([(*key, w) for key, w in weights.items()], "business_id string, term string, weight double")
    assert {tuple(r) for r in choose_quotes(words, weighted).collect()} == expected


def test_digests_quote_short_reviews_as_delivered(spark):
    rows = catalog.restaurant_digests(spark, data("sf0.001")).collect()
    cleaned = {r.review_id: r.text.split() for r in catalog.clean_reviews(spark, data("sf0.001")).collect()}
    current = {r.review_id: (r.business_id, r.text) for r in catalog.reviews_of_open_restaurants(spark, data("sf0.001")).collect()}
    gains = {(r.business_id, r["rank"]): r.gain for r in rows}
    assert rows and len(gains) == len(rows)
    assert all(current[r.review_id] == (r.business_id, r.text) and 1 <= len(cleaned[r.review_id]) <= 100 for r in rows)
    assert all(gain <= gains[b, rank - 1] + 1e-6 for (b, rank), gain in gains.items() if rank > 1)


def test_word_weights_equal_the_exact_solution(spark):
    rng = np.random.default_rng(9)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [[vocabulary[i] for i in rng.integers(0, 30, rng.integers(0, 9))] for _ in range(400)]
    stars = [float(np.clip(round(3 + ("w1" in t) * 1.6 - ("w2" in t) * 1.9 + rng.normal() / 2), 1, 5)) for t in texts]
    rated = spark.createDataFrame(list(zip(texts, stars)), "words array<string>, stars double")
    model = learn_ratings(rated)
    x = np.array([[1.0, *(w in t for w in vocabulary)] for t in texts])
    exact = np.linalg.solve(x.T @ x + np.diag([0.0] + [10.0] * 30), x.T @ np.array(stars))
    found = {r.word: r.weight for r in model.weights(rated).collect()}
    assert [found[w] for w in [None, *vocabulary]] == pytest.approx(exact, abs=1e-4)
    asked = spark.createDataFrame([([],), (["new"],), (["w1", "w1", "new"],), (["w1"] + vocabulary[3:],)], "words array<string>")
    expected = [exact[0], exact[0], exact[0] + exact[2], exact[0] + exact[2] + exact[4:].sum()]
    assert [r.rating for r in model.predict(asked).collect()] == pytest.approx(np.clip(expected, 1, 5), abs=1e-3)
    error = held_out_error(rated.withColumn("fold", F.monotonically_increasing_id() % 4), F.col("fold") == 0).first()
    assert 50 < error.n < 150 and error.model_error < 0.8 * error.mean_error
    assert learn_ratings(rated.where(F.size("words") == 0)) is None


def test_unreadable_ratings_are_filled_in(spark):
    rows = {r.review_id: r.rating for r in catalog.ratings_from_text(spark, data("odd")).collect()}
    rejected = {r.review_id for r in catalog.review_rejects(spark, data("odd")).where("reason = 'bad_stars'").collect()}
    assert rejected and set(rows) == rejected and all(1 <= rating <= 5 for rating in rows.values())
