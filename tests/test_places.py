"""Assignments under a limit of places, against the best found by trying all."""

from __future__ import annotations

import functools
import math
from collections import Counter

import numpy as np
import pytest
from palate.operators.similarity import cosine_pairs
from palate.plans import catalog
from tests.conftest import data


def _best_sum(scores: np.ndarray, places: int) -> float:
    @functools.cache
    def best(user, room):
        if user == len(scores):
            return 0.0
        return max([best(user + 1, room), *(s + best(user + 1, (*room[:i], room[i] - 1, *room[i + 1:]))
                                            for i, s in enumerate(scores[user]) if room[i] and s > 0)])
    return best(0, (places,) * scores.shape[1])


def _check(rows, scores: dict, places: int) -> float:
    """Whether an assignment keeps to the limits and leaves nobody out who could have a place; its sum."""
    taken, users = Counter(r.business_id for r in rows), {r.user_id for r in rows}
    assert len(users) == len(rows) and all(scores[r.user_id, r.business_id] == r.score for r in rows)
    assert not taken or max(taken.values()) <= places
    assert all(u in users or taken[b] == places for u, b in scores)
    return sum(r.score for r in rows)


def test_users_are_spread_over_restaurants(spark):
    pairs = {(r.user_id, r.business_id): r.score for r in catalog.user_business_cosine(spark, data("sf0.001"), lo=3, hi=None, min_reviews=3).collect()}
    users, restaurants = (sorted({p[i] for p in pairs}) for i in (0, 1))
    table = np.array([[pairs.get((u, b), 0.0) for b in restaurants] for u in users])
    places = math.ceil(len(users) / len(restaurants))
    found = catalog.recommend_limited_places(spark, data("sf0.001"), places=places).collect()
    assert _check(found, pairs, places) >= 0.99 * _best_sum(table, places) > 0
