"""The most similar documents, against the scores of all pairs.

Weights are made up for the tests; many documents are equal, so that scores tie.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from palate.operators import similarity
from palate.plans.jobs import recommend_job
from palate.plans.recommend import Side, nearest_businesses, user_business_scores
from palate.sources.files import write_csv
from palate.sources.tables import read_table
from tests.conftest import data


def _weights(spark, key: str, documents: int, shift: int = 0):
    rows = [(f"d{i}", f"t{(i % 7 * j + shift) % 11}", float(1 + (i % 7 + j) % 4)) for i in range(documents) for j in range(1, 5)]
    return spark.createDataFrame(rows, f"{key} string, term string, weight double").groupBy(key, "term").agg(F.sum("weight").alias("weight"))


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def _sides(spark):
    sides = [(key, _weights(spark, key, n, shift)) for key, n, shift in (("user_id", 30, 0), ("business_id", 18, 3))]
    return [Side(key, w.select(key).distinct(), w.select(key, "term", F.col("weight").cast("long").alias("tf"))) for key, w in sides]


def _assert_best(user, business, scope="side"):
    expected = similarity.best_per_key(user_business_scores(user, business, scope), "user_id", "business_id")
    found = nearest_businesses(user, business, idf_scope=scope)
    assert _rows(found, "user_id", "business_id", "score") == _rows(expected, "user_id", "business_id", "score") != []


def test_recommendations_from_csv_equal_those_from_tables(spark, tmp_path):
    root, out = data("sf0.001"), str(tmp_path)
    for name in ("reviews", "businesses", "users"):
        write_csv(read_table(spark, root, name), f"{out}/{name}")
    fixed = f"{root}/training_text.parquet", f"{root}/word_list.parquet"
    from_csv, from_tables = (recommend_job(spark, *paths, *fixed, f"{out}/{source}", source=source, lo=3, hi=None, n=None, min_reviews=3)
                             for source, paths in (("csv", [f"{out}/{n}" for n in ("reviews", "businesses", "users")]),
                                                   ("parquet", [f"{root}/{n}.parquet" for n in ("reviews", "businesses", "users")])))
    assert _rows(from_csv, "user_id", "business_id", "score") == _rows(from_tables, "user_id", "business_id", "score") != []
