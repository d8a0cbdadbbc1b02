"""Physical plans have the shape the operators are designed for."""

from __future__ import annotations

from palate.operators import listings, similarity
from palate.plans import catalog
from palate.sources.tables import read_table
from tests.conftest import data


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommender_has_no_cartesian_product_or_python(spark):
    plan = _plan(catalog.recommend_joint_idf(spark, data("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_pair_sums_are_not_shuffled(spark):
    weights = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 1.0)], "id string, term string, weight double")
    for other in (None, weights):
        plan = _plan(similarity.block_dot(weights, other, ["id"], ["id"]))
        pair_sums, inputs = plan.split("Union", 1)
        assert pair_sums.count("Exchange") == 1 and "Exchange hashpartitioning(_row" in pair_sums
        assert "Generate inline" in pair_sums.split("Exchange")[0]


def test_top_users_avoid_a_full_sort(spark):
    plan = _plan(listings.top_users(read_table(spark, data("sf0.001"), "users"), 10))
    assert "TakeOrderedAndProject" in plan


def test_top_k_uses_a_window_group_limit(spark):
    scores = spark.createDataFrame([("u", f"b{i}", i / 10) for i in range(10)],
                                   "user_id string, business_id string, score double")
    plan = _plan(similarity.top_k_per_key(scores, "user_id", "business_id", 3))
    assert "WindowGroupLimit" in plan


def test_review_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(catalog.positive_reviews(spark, data("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "useful" not in scan and "date:" not in scan
    assert "IsNotNull(review_id)" in scan
