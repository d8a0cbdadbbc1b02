"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from palate.operators import profiles, reviews as rv, similarity
from palate.sources.tables import read_table
from tests.conftest import data


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_versions_and_profiles_ignore_partitioning(spark):
    feed = read_table(spark, data("odd"), "reviews")
    one = feed.repartition(1)
    many = feed.repartition(7, "text").orderBy(F.rand(3))
    for make in (lambda f: rv.current_reviews(f),
                 lambda f: profiles.concat_texts(rv.current_reviews(f).where(F.col("business_id").isNotNull()),
                                                 "business_id")):
        assert _rows(make(one)) == _rows(make(many))


def test_cosine_is_symmetric_and_bounded(spark):
    rows = [(d, t, float(w)) for d, t, w in [("a", "x", 1), ("a", "y", 2), ("b", "x", 3), ("b", "z", 1),
                                             ("c", "y", 1), ("c", "z", 5), ("d", "q", 1)]]
    docs = spark.createDataFrame(rows, "id string, term string, weight double")
    left = docs.withColumnRenamed("id", "l_id")
    right = docs.withColumnRenamed("id", "r_id")
    forward = {(r.l_id, r.r_id): r.score for r in similarity.cosine_pairs(left, right, "l_id", "r_id").collect()}
    assert all(0 < s <= 1 for s in forward.values())
    assert all(forward[(b, a)] == s for (a, b), s in forward.items())
    assert forward[("a", "a")] == 1.0 and ("a", "d") not in forward
