"""Samples, cleaned profiles and topics of whole tables, against plain Python over the same files."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from palate.plans import catalog
from tests.conftest import data
from tests.test_recommend_brute_force import _cleaner, _num, _restaurants, _tokens


def _current(folder: str) -> pd.DataFrame:
    feed = pd.read_parquet(f"{data(folder)}/reviews.parquet")
    feed = feed[feed.review_id.notna()].sort_values("ingested_at").groupby("review_id").tail(1)
    return feed.sort_values("review_id")


def _popular(folder: str, least: int) -> dict[str, list]:
    """Texts of each open restaurant with enough reviews, in the order of their ids."""
    current = _current(folder)
    texts = current[current.business_id.isin(_restaurants(data(folder)))].groupby("business_id").text.apply(list)
    return {business: found for business, found in texts.items() if len(found) >= least}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_user_profiles(spark, folder):
    clean, current = _cleaner(data(folder)), _current(folder)
    liked = current[(current.stars.map(_num) > 3) & current.user_id.notna()].groupby("user_id").text.apply(list)
    expected = {user: " ".join(clean(t) for text in texts for t in _tokens(text)) for user, texts in liked.items() if len(texts) == 3}
    found = {r.user_id: r.reviews for r in catalog.clean_user_profiles(spark, data(folder), lo=3, hi=3).collect()}
    assert expected and found == expected


def test_sampled_profiles_hold_whole_texts(spark):
    popular = _popular("sf0.01", 3)
    found = [tuple(r) for r in catalog.sample_profiles(spark, data("sf0.01"), fraction=0.7, min_reviews=3).collect()]
    copies = {}
    for business, copy, reviews in found:
        assert reviews == " ".join(t for t in popular[business] if t)
        copies.setdefault(business, []).append(copy)
    assert 1 < len(copies) < len(popular) and all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())


def test_sampled_reviews_come_from_popular_restaurants(spark):
    texts = {r.review_id: (r.business_id, r.text) for r in _current("sf0.01").itertuples()}
    popular = _popular("sf0.01", 3)
    found = catalog.sample_reviews(spark, data("sf0.01"), fraction=0.2, min_reviews=3).collect()
    size = sum(map(len, popular.values()))
    assert all(texts[r.review_id] == (r.business_id, r.text) and r.business_id in popular for r in found)
    assert abs(len(found) - 0.2 * size) < 5 * (0.2 * size) ** 0.5 and len({(r.review_id, r.copy) for r in found}) == len(found)


def test_cohort_sample_takes_qualifying_users(spark):
    current = _current("sf0.01")
    counts = current[(current.stars.map(_num) > 3) & current.user_id.notna()].groupby("user_id").size()
    found = [r.user_id for r in catalog.cohort_sample(spark, data("sf0.01"), n=7, lo=3, hi=4).collect()]
    assert len(set(found)) == len(found) == 7 and set(counts[found]) <= {3, 4}


def test_topics_of_restaurants_match_a_dense_decomposition(spark):
    weights = catalog.tfidf(spark, data("sf0.001"), min_reviews=3).toPandas()
    dense = weights.pivot(index="business_id", columns="term", values="weight").fillna(0.0)
    u, s, _ = np.linalg.svd(dense.to_numpy(), full_matrices=False)
    found = catalog.lsa_business_topics(spark, data("sf0.001"), k=2, min_reviews=3).toPandas()
    found = found.pivot(index="business_id", columns="topic", values="value").fillna(0.0).reindex(dense.index).to_numpy()
    assert np.abs(found) == pytest.approx(np.abs(u[:, :2] * s[:2]), abs=0.01 * s[0])
