"""Path-based jobs: files written and read back, and agreement between pipelines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from palate.operators import profiles
from palate.operators.reviews import current_reviews
from palate.plans import catalog, jobs
from palate.sources.tables import read_table
from tests.conftest import data


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_profile_files_give_the_same_recommendations(spark):
    root = data("sf0.001")
    out = _tmp()
    cur = current_reviews(read_table(spark, root, "reviews"))
    businesses = read_table(spark, root, "businesses")
    train, words = f"{root}/training_text.parquet", f"{root}/word_list.parquet"
    jobs.clean_profiles_job(spark, profiles.cohort_reviews(cur, 3, None, None),
                            "user_id", train, words, f"{out}/users")
    jobs.clean_profiles_job(spark, profiles.popular_restaurant_reviews(businesses, cur, 3),
                            "business_id", train, words, f"{out}/businesses")
    rows = jobs.recommend_from_profiles_job(spark, f"{out}/users", f"{out}/businesses",
                                            f"{root}/businesses.parquet", f"{root}/users.parquet",
                                            f"{out}/recs")
    got = {r.user_id: (r.business_id, r.score) for r in rows.collect()}
    expected = {r.user_id: (r.business_id, r.score)
                for r in catalog.recommend_all_users(spark, root).collect()}
    assert got.keys() == expected.keys()
    for u in got:
        assert got[u][0] == expected[u][0]
        assert got[u][1] == pytest.approx(expected[u][1], abs=2e-6)
    lines = [r.value for r in spark.read.text(f"{out}/recs/lines").collect()]
    assert len(lines) == len(got) and all(v.startswith("[") and v.endswith("]") for v in lines)


def test_raw_profile_file_cleaning_matches_review_cleaning(spark):
    root = data("sf0.001")
    out = _tmp()
    jobs.business_profiles_job(spark, f"{root}/businesses.parquet", f"{root}/reviews.parquet",
                               f"{out}/raw", min_reviews=3)
    jobs.clean_profile_file_job(spark, f"{out}/raw", "business_id", f"{root}/training_text.parquet",
                                f"{root}/word_list.parquet", f"{out}/clean")
    got = {r.business_id: r.reviews for r in jobs.read_profiles_csv(spark, f"{out}/clean", "business_id").collect()}
    expected = {r.business_id: r.reviews
                for r in catalog.clean_business_profiles(spark, root, min_reviews=3).collect()}
    assert got == expected and len(got) > 0


def test_word_count_job_writes_one_file(spark):
    root = data("sf0.001")
    out = _tmp() + "/wc"
    text_dir = _tmp() + "/lines"
    read_table(spark, root, "training_text").select("value").write.text(text_dir)
    jobs.word_count_job(spark, text_dir, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    lines = spark.read.text(out)
    assert lines.where(~F.col("value").rlike(r"^\([A-Za-z0-9_]+,[0-9]+\)$")).count() == 0


def test_file_pipeline_recommend_equals_direct_one(spark):
    root = data("sf0.001")
    via_files = {r.user_id: r.business_id for r in
                 catalog.recommend(spark, root, lo=3, hi=None, n=None, min_reviews=3).collect()}
    direct = {r.user_id: r.business_id for r in catalog.recommend_all_users(spark, root).collect()}
    assert via_files == direct and len(direct) > 0
    chosen = catalog.recommend(spark, root, lo=3, hi=None, n=5, min_reviews=3).collect()
    # IDF is fitted over the chosen users only, so their winners may differ
    # from the all-user run; they must still be qualifying users.
    assert 0 < len(chosen) <= 5 and {r.user_id for r in chosen} <= set(direct)


def test_sampled_profile_job_matches_sampled_query(spark):
    root = data("sf0.001")
    out = _tmp() + "/sampled"
    jobs.business_profiles_job(spark, f"{root}/businesses.parquet", f"{root}/reviews.parquet", out,
                               min_reviews=3, sample_fraction=0.5, seed=7)
    got = {r.business_id: r.reviews for r in jobs.read_profiles_csv(spark, out, "business_id").collect()}
    expected = {r.business_id: r.reviews for r in
                catalog.business_profiles_sampled(spark, root, min_reviews=3, fraction=0.5, seed=7).collect()}
    assert got == expected and len(got) > 0


def test_word_list_from_text_file(spark):
    from palate.operators.listings import load_word_list
    from palate.sources.files import read_word_list
    root = data("odd")
    table = read_table(spark, root, "word_list")
    path = _tmp() + "/words"
    table.select(F.col("word").alias("value")).write.text(path)
    from_text = {r.word for r in load_word_list(read_word_list(spark, path)).collect()}
    assert from_text == {r.word for r in load_word_list(table).collect()}


def test_text_export_writes_a_line_per_recommendation(spark):
    limits = dict(lo=3, hi=None, n=None, min_reviews=3)
    lines = {r.user_id: r.value for r in catalog.recommendations_text_export(spark, data("sf0.001"), **limits).collect()}
    rows = catalog.recommend(spark, data("sf0.001"), **limits).collect()
    assert rows and lines == {r.user_id: f"[{r.user_name or 'null'},{r.user_id},{r.business_name or 'null'},{r.business_id}]"
                              for r in rows}


def test_csv_exports_are_read_by_header_and_in_parts_without_line_breaks(spark):
    from palate.sources.files import has_line_breaks, read_csv_export, write_csv
    from palate.sources.tables import USERS
    out, users = _tmp(), read_table(spark, data("sf0.001"), "users")
    write_csv(users.select(users.columns[::-1]).repartition(3), f"{out}/users")
    assert not has_line_breaks(spark, f"{out}/users")
    blank = users.select(*[F.nullif(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in users.dtypes])
    assert read_csv_export(spark, f"{out}/users", USERS).exceptAll(blank).isEmpty()
    jobs.top_users_job(spark, f"{out}/users", f"{out}/top", source="csv")
    jobs.top_users_job(spark, f"{data('sf0.001')}/users.parquet", f"{out}/same")
    assert spark.read.csv(f"{out}/top").collect() == spark.read.csv(f"{out}/same").collect()
    # A name made up for the test, with all that CSV has to quote.
    odd = spark.createDataFrame([("b", 'Joe\'s "Grill",\r\nBar ')], "id string, name string")
    write_csv(odd, f"{out}/odd")
    assert has_line_breaks(spark, f"{out}/odd")
    assert read_csv_export(spark, f"{out}/odd", odd.select("name", "id").schema).collect() == odd.select("name", "id").collect()


def test_profile_jobs_give_the_same_from_csv(spark):
    from palate.sources.files import write_csv
    out, root = _tmp(), data("sf0.001")
    for name in ("reviews", "businesses"):
        table = read_table(spark, root, name)
        write_csv(table.select(table.columns[::-1]).repartition(2), f"{out}/{name}")
    jobs.business_profiles_job(spark, f"{out}/businesses", f"{out}/reviews", f"{out}/a", 3, source="csv")
    jobs.business_profiles_job(spark, f"{root}/businesses.parquet", f"{root}/reviews.parquet", f"{out}/b", 3)
    a, b = (jobs.read_profiles_csv(spark, f"{out}/{x}", "business_id") for x in "ab")
    assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()
