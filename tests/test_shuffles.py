"""Texts and words stay where they are unless a step has to bring them together."""

from __future__ import annotations

import os
import re

import pytest
from palate.operators.context import correct_in_context
from palate.operators.phrases import find_phrases
from palate.operators.text import vocabulary
from palate.plans import catalog, jobs
from palate.plans.cleaning import clean_review_texts
from palate.plans.recommend import hashed
from palate.session import shared_root, store
from palate.streaming.weights import contributions
from tests.conftest import data


def _texts(spark, *texts):
    return spark.createDataFrame([(f"r{i}", text) for i, text in enumerate(texts)], "review_id string, text string")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _room(spark) -> int:
    root = shared_root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names)


def test_stored_copy_is_small_and_equal(spark):
    df = spark.range(20_000).selectExpr("concat('an-id-of-some-length-', id % 50) AS id", "concat('word', id % 90) AS term", "id % 3 AS n")
    before = _room(spark)
    copy = store(df)
    assert copy.schema.names == df.schema.names and copy.exceptAll(df).isEmpty() and df.exceptAll(copy).isEmpty()
    assert _room(spark) - before < 200_000  # of some 700,000 bytes of text


def test_hashed_terms_are_stored_small(spark):
    side = catalog._business_side(spark, data("sf0.001"), 3)
    assert "FileScan parquet" in _plan(hashed(side, 1 << 20).tf)


def test_vocabulary_groups_by_word_only(spark):
    found = vocabulary(_texts(spark, "Tea, tea and cake", "cake", "", None, "more tea"))
    assert {tuple(r) for r in found.collect()} == {("tea", 3, 2), ("and", 1, 1), ("cake", 2, 2), ("more", 1, 1)}
    assert not any("," in keys for keys in re.findall(r"HashAggregate\(keys=\[([^]]*)\]", _plan(found)))


def test_clean_words_are_looked_up_without_a_shuffle(spark):
    model = spark.createDataFrame([("cake", 3), ("tea", 2)], "word string, freq long")
    found = clean_review_texts(_texts(spark, "cakke and tea", ""), model)
    assert "BroadcastHashJoin [token" in _plan(found)
    assert {tuple(r) for r in found.collect()} == {("r0", "cake and tea"), ("r1", "")}


def test_correction_needs_no_window_over_texts(spark):
    model = spark.createDataFrame([("cat", 3), ("car", 2), ("my", 9)], "word string, freq long")
    training = spark.createDataFrame([("my car",)], "value string")
    found = correct_in_context(_texts(spark, "my caq", "caq"), training, model)
    assert "Window" not in _plan(found)
    assert {tuple(r) for r in found.collect()} == {("r0", 0, "my", "my"), ("r0", 1, "caq", "car"), ("r1", 0, "caq", "cat")}


def test_neighbouring_words_are_counted_once(spark):
    texts = _texts(spark, *["good ice cream here"] * 6, *["some tea"] * 20)
    found = find_phrases(texts, spark.createDataFrame([("the",)], "word string"))
    assert "Generate" not in _plan(found)
    assert ("ice", "cream", 6) in {tuple(r)[:3] for r in found.collect()}


def test_profile_differences_are_not_summed_twice(spark):
    reviews = spark.createDataFrame([("u", "b", "5", "Tea tea"), ("u", None, "1", "no")], "user_id string, business_id string, stars string, text string")
    found = contributions(reviews, -1)
    assert "Exchange" not in _plan(found)
    user, business = ([("", -1), ("tea", -1), ("tea", -1)] for _ in range(2))
    assert sorted(tuple(r) for r in found.collect()) == [("business", "b", *x) for x in business] + [("user", "u", *x) for x in user]


@pytest.mark.parametrize("query", [catalog.recommend, catalog.recommendations_text_export])
def test_profile_reviews_are_picked_without_a_shuffle(spark, monkeypatch, query):
    plans, clean = [], jobs.clean_profiles_job

    def noted(session, reviews, *args, **params):
        plans.append(_plan(reviews))
        return clean(session, reviews, *args, **params)

    monkeypatch.setattr(jobs, "clean_profiles_job", noted)
    assert not query(spark, data("sf0.001"), lo=3, hi=None, n=None, min_reviews=3).isEmpty()
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)
