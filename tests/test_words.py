"""Phrases, correction in context and frequent words of a period against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from palate.operators.context import correct_in_context
from palate.operators.periods import frequent_words, monthly_summaries
from palate.operators.phrases import find_phrases, join_phrases


def _texts(spark, texts):
    return spark.createDataFrame([(f"r{i:03}", t) for i, t in enumerate(texts)], "review_id string, text string")


def test_phrases_become_terms(spark):
    texts = ["Good ice cream, here", "ice cream! cake", "the soup was good", "cold soup and ice", "Ice-cream ice cream"] * 4 + [None, "", "ice"]
    docs, stops = _texts(spark, texts), spark.createDataFrame([("the",), ("was",)], "word string")
    found = {(r["first"], r["second"]): (r["n"], r["score"]) for r in find_phrases(docs, stops, least_score=5.0).collect()}
    words = [["".join(c for c in w.lower() if c.isalpha()) for w in (t or "").split()] for t in texts]
    pairs = Counter(p for w in words for p in zip(w, w[1:]))
    total = sum(pairs.values())
    expected = {}
    for (a, b), n in pairs.items():
        r, q = (sum(m for p, m in pairs.items() if p[i] == w) for i, w in enumerate((a, b)))
        cells = [(n, r * q), (r - n, r * (total - q)), (q - n, (total - r) * q), (total - r - q + n, (total - r) * (total - q))]
        score = 2 * sum(k * math.log(k * total / e) for k, e in cells if k)
        if n >= 5 and n * total > r * q and score >= 5 and not {a, b} & {"the", "was"}:
            expected[a, b] = (n, pytest.approx(score, abs=1e-5))
    assert found == expected and ("ice", "cream") in found
    phrases = spark.createDataFrame([("ice", "cream"), ("cream", "cake")], "first string, second string")
    joined = {r.review_id: r.text for r in join_phrases(docs, phrases).collect()}
    assert joined["r000"] == "good ice_cream here" and joined["r001"] == "ice_cream cake" and joined["r020"] == "" and len(joined) == len(texts)


def test_best_path_equals_brute_force(spark):
    lines = ["hot soup"] * 9 + ["used soap", "used soap", "the soup was hot", "soap"]
    training = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    counts = Counter(w for line in lines for w in line.split())
    follows = Counter(p for line in lines for p in itertools.pairwise(line.split()))
    texts = ["used soxp", "hot soxp soxp", "soxp", "used soxp was soxp hot soxp", "the zzzzzz", "", None]
    found = {}
    for r in correct_in_context(_texts(spark, texts), training, spark.createDataFrame(list(counts.items()), "word string, freq long")).orderBy("review_id", "pos").collect():
        found.setdefault(r.review_id, []).append(r.corrected)

    def score(words):
        shares = [counts.get(w, 1) / sum(counts.values()) for w in words]
        return math.log(shares[0]) + sum(math.log((follows[a, b] + share) / (sum(n for p, n in follows.items() if p[0] == a) + 1))
                                         for a, b, share in zip(words, words[1:], shares[1:]))

    for i, text in enumerate(texts[:5]):
        paths = itertools.product(*[["soup", "soap"] if w == "soxp" else [w] for w in text.split()])
        assert score(found[f"r{i:03}"]) == pytest.approx(max(map(score, paths)))
    assert found["r000"] == ["used", "soap"] and found["r001"][1] == "soup" and len(found) == 5


def test_summaries_keep_counts_within_their_bound(spark):
    rows = [(dt.datetime(2014 + i % 3, 1 + i % 7, 3), f"w{int(i ** 0.5) % 40}") for i in range(6000)]
    summaries = monthly_summaries(spark.createDataFrame(rows, "date timestamp_ntz, token string"), share=0.02)
    assert summaries.groupBy("month").count().agg(F.max("count")).first()[0] <= 50
    found = {(r.month, r.word): (r.n, r.total) for r in frequent_words(summaries, months=12, least_share=0.03).collect()}
    for end in {date.date().replace(day=1) for date, _ in rows}:
        words = Counter(w for date, w in rows if end.replace(year=end.year - 1) < date.date().replace(day=1) <= end)
        total = sum(words.values())
        for word, n in words.items():
            if (end, word) in found:
                assert found[end, word][1] == total and n - 0.02 * total <= found[end, word][0] <= n and n >= 0.03 * total
            else:
                assert n < 0.05 * total
