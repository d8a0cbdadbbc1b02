"""Streaming feed maintenance survives a stop and restart, and matches the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from palate.operators.reviews import current_reviews
from palate.plans.recommend import recommender_sides, side_weights
from palate.sources.tables import REVIEWS
from palate.streaming import feed as feed_module
from palate.streaming.feed import latest_reviews_stream, word_count_stream
from palate.streaming.merge import merge_in_batches
from palate.streaming.weights import profile_weights_stream, token_differences


def _feed(spark):
    t = dt.datetime
    # Small invented feed: a re-delivery, an edit that changes rating and
    # business, a late arrival, a null business and junk stars.
    rows = [
        ("r1", "u1", "b1", "5", 1, "good food", t(2015, 1, 1), t(2015, 1, 1, 1)),
        ("r2", "u2", "b1", "2", 0, "bad", t(2015, 1, 2), t(2015, 1, 2, 1)),
        ("r1", "u1", "b1", "5", 1, "good food", t(2015, 1, 1), t(2015, 1, 1, 1)),
        ("r3", "u1", "b2", "4.0", 2, "fine", t(2015, 1, 3), t(2015, 2, 3, 1)),
        ("r2", "u2", "b2", "4", 0, "bad UPDATE: better", t(2015, 1, 2), t(2015, 3, 2, 1)),
        ("r4", "u3", None, "n/a", 0, None, t(2014, 6, 1), t(2015, 3, 5, 1)),
        ("r5", "u3", "b1", " 5 ", 0, "late one", t(2014, 1, 1), t(2015, 4, 1, 1)),
    ]
    return spark.createDataFrame(rows, REVIEWS)


def _write_parts(spark, df, folder):
    # one file per ingestion month, so the stream sees several batches
    months = sorted({(r.ingested_at.year, r.ingested_at.month) for r in df.collect()})
    for i, (y, m) in enumerate(months):
        part = df.where((F.year("ingested_at") == y) & (F.month("ingested_at") == m))
        part.coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return len(months)


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def _files(folder):
    return sum(len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(folder))


def test_stream_restart_after_a_failure_mid_batch_matches_batch(spark, monkeypatch):
    feed, base = _feed(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    n_parts = _write_parts(spark, feed, f"{base}/src")
    root, write = f"{base}/out", feed_module.write_batch

    def failing(rows, root, batch):
        # A failure made up for the test: the third batch writes some rows, but the job dies before it ends.
        write(rows.limit(1) if batch == 2 else rows, root, batch)
        if batch == 2:
            raise RuntimeError("simulated executor loss")

    monkeypatch.setattr(feed_module, "write_batch", failing)
    with pytest.raises(Exception):
        latest_reviews_stream(spark, f"{base}/src/*", root, files_per_batch=1)
    monkeypatch.setattr(feed_module, "write_batch", write)
    current = latest_reviews_stream(spark, f"{base}/src/*", root, files_per_batch=1)
    assert len([d for d in os.listdir(f"{root}/updates") if d.startswith("batch=")]) == n_parts
    cols = ["review_id", "user_id", "business_id", "stars", "text", "ingested_at"]
    assert current.count() == 5 and _as_set(current, cols) == _as_set(current_reviews(feed), cols)


def test_stream_takes_edits_that_arrive_after_a_run(spark):
    feed, base = _feed(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["review_id", "business_id", "stars", "ingested_at"]
    feed.where("ingested_at < '2015-03-01'").coalesce(1).write.parquet(f"{base}/src/a")
    first = latest_reviews_stream(spark, f"{base}/src/*", f"{base}/out", cols)
    assert ("r2", "b1") in _as_set(first, cols[:2])
    feed.where("ingested_at >= '2015-03-01'").coalesce(1).write.parquet(f"{base}/src/b")
    for _ in range(2):  # the second time nothing is new, and nothing is written
        current = latest_reviews_stream(spark, f"{base}/src/*", f"{base}/out", cols)
        assert current.count() == 5 and _as_set(current, cols) == _as_set(current_reviews(feed), cols)
        assert len(os.listdir(f"{base}/out/updates")) == 2


def test_batch_merge_resumes_after_stop(spark):
    feed = _feed(spark)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    partial = merge_in_batches(spark, feed, base, stop_after=2, rows_per_batch=1)
    assert {r.review_id for r in partial.collect()} == {"r1", "r2", "r3"}
    final = merge_in_batches(spark, feed, base)
    files = _files(base)
    again = merge_in_batches(spark, feed, base)
    assert _files(base) == files  # a run without news stores nothing
    cols = ["review_id", "business_id", "stars", "ingested_at"]
    assert _as_set(final, cols) == _as_set(current_reviews(feed), cols) == _as_set(again, cols)


def test_merge_takes_what_arrives_between_runs(spark):
    feed, base = _feed(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["review_id", "business_id", "stars", "ingested_at"]
    early = feed.where("ingested_at > '2015-01-31'").limit(2)  # no row of January, half of March
    merge_in_batches(spark, early, base)
    merged = merge_in_batches(spark, feed, base)
    assert _as_set(merged, cols) == _as_set(current_reviews(feed), cols)
    assert merged.count() == merged.select("review_id").distinct().count() == 5


def test_merge_keeps_rows_without_ingestion_time(spark):
    feed, base = _feed(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["review_id", "business_id", "stars", "ingested_at"]
    # Made-up rows: an undated version of a dated review, and a review that has no date at all.
    undated = [("r1", "u1", "b9", "1", 0, "undated", None, None), ("r6", "u4", "b2", "3", 0, "only one", None, None)]
    merged = merge_in_batches(spark, feed.union(spark.createDataFrame(undated, REVIEWS)), base)
    assert _as_set(merged, cols) == _as_set(current_reviews(feed), cols) | {("r6", "b2", "3", None)}


def test_word_counts_go_on_after_a_restart(spark):
    feed, base = _feed(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed.where("review_id < 'r3'").coalesce(1).write.parquet(f"{base}/src/a")
    word_count_stream(spark, f"{base}/src/*", f"{base}/out")
    feed.where("review_id >= 'r3'").coalesce(1).write.parquet(f"{base}/src/b")
    expected = {("good", 2), ("bad", 2), ("fine", 1), ("late", 1)}
    for root in (f"{base}/out", f"{base}/other"):  # another root counts everything from the start
        assert expected <= _as_set(word_count_stream(spark, f"{base}/src/*", root), ["word", "count"])


def test_weights_follow_edits_without_a_refit(spark):
    """Deliveries over several runs, one of them repeated, give the weights of a fit over the final reviews."""
    t = dt.datetime
    # Made-up reviews: u1 loses a positive review by an edit, and with it the profile; r9 moves to another business.
    words = ["soup", "bread", "salad", "coffee", "cake", "rice", "wine"]
    rows = [(f"r{i}", f"u{i % 6}", f"b{i % 5}", "5", 0, f"{words[i % 7]} {words[i % 4]}", t(2015, 1, 1), t(2015, 1, 1 + i)) for i in range(18)]
    edits = [("r1", "u1", "b1", "1", 0, "bad soup", t(2015, 1, 1), t(2015, 3, 1)), ("r9", "u3", "b2", "5", 0, "cake cake", t(2015, 1, 1), t(2015, 3, 3)), rows[2]]
    businesses = spark.createDataFrame([(f"b{i}", "Place", 1, "Restaurants") for i in range(4)], "business_id string, name string, is_open int, categories string")
    model = spark.createDataFrame([(w, 1) for w in words], "word string, freq long")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, some in enumerate([rows[:5], rows[5:] + rows[:1], edits]):
        spark.createDataFrame(some, REVIEWS).coalesce(1).write.parquet(f"{base}/src/{i}")
        token_differences(spark, f"{base}/src/*", f"{base}/out")
    found = profile_weights_stream(spark, f"{base}/src/*", f"{base}/out", businesses, model)  # nothing is new
    found = {(r.side, r.id, r.term): round(r.weight, 9) for r in found.collect()}
    current = current_reviews(spark.createDataFrame(rows + edits, REVIEWS))
    user, business = side_weights(*recommender_sides(current, businesses, spark.createDataFrame([(0, " ".join(words))], "line_no long, value string"),
                                                     spark.createDataFrame([("soup",)], "word string"), 3, None, None, 0, 3))
    assert found == {("user", r.user_id, r.term): round(r.weight, 9) for r in user.collect()} | {
        ("business", r.business_id, r.term): round(r.weight, 9) for r in business.collect()}
    assert {key[1] for key in found} >= {"u0", "u3", "b0", "b2"} and not any(key[1] in ("u1", "b4") for key in found)
