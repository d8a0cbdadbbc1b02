"""Batch jobs with explicit input and output paths.

Each job reads its inputs with declared schemas, runs one lazy plan and
writes its result.  Outputs are written whole: a rerun writes a new folder
or replaces the old one entirely, so a job interrupted and started again
leaves no partial mixture.  Jobs that take ``source`` read the feed and the
listings from Parquet or, with ``source="csv"``, from CSV exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palate.operators.listings import conform_businesses, conform_users, top_users
from palate.operators.profiles import business_profiles, user_profiles
from palate.operators.reviews import current_reviews, rejected_reviews, valid_reviews
from palate.operators.text import word_counts
from palate.plans.cleaning import clean_profile_parts, clean_profiles, clean_review_texts
from palate.plans.recommend import recommend
from palate.session import shared_root
from palate.sources.files import (bracket_line, pair_line, read_csv_export, read_csv_typed,
                                  read_lines, write_csv, write_lines)
from palate.sources.tables import BUSINESSES, REVIEWS, TRAINING_TEXT, USERS, WORD_LIST

TOP_USERS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                                 T.StructField("name", T.StringType()),
                                 T.StructField("review_count", T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType, source: str = "parquet") -> DataFrame:
    if source == "csv":
        return read_csv_export(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def profile_schema(key: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.StringType()), T.StructField("reviews", T.StringType())])


def top_users_job(spark: SparkSession, users_path: str, out_path: str, k: int = 10, source: str = "parquet") -> str:
    """The k most active users, written as one CSV folder with a header."""
    return write_csv(top_users(_read(spark, users_path, USERS, source), k), out_path)


def user_profiles_job(spark: SparkSession, reviews_path: str, out_path: str, lo=100, hi=100,
                      n=10, seed=0, source: str = "parquet") -> str:
    """Profiles of a cohort of users, written as CSV keeping quotes and newlines."""
    current = current_reviews(_read(spark, reviews_path, REVIEWS, source), ["review_id", "user_id", "stars", "text"])
    return write_csv(user_profiles(current, lo, hi, n, seed), out_path)


def business_profiles_job(spark: SparkSession, businesses_path: str, reviews_path: str,
                          out_path: str, min_reviews: int = 1000, sample_fraction: float | None = None,
                          seed: int = 0, source: str = "parquet") -> str:
    """Profiles of popular open restaurants, written as CSV.

    With ``sample_fraction`` the qualifying reviews are first sampled with
    replacement (Poisson copies, repeatable for a seed) and the copies are
    joined in (review_id, copy) order; the threshold applies before sampling.
    """
    from palate.operators.profiles import popular_restaurant_reviews
    from palate.operators.sampling import sample_with_replacement
    current = current_reviews(_read(spark, reviews_path, REVIEWS, source), ["review_id", "business_id", "text"])
    businesses = _read(spark, businesses_path, BUSINESSES, source)
    if sample_fraction is None:
        return write_csv(business_profiles(businesses, current, min_reviews), out_path)
    revs = popular_restaurant_reviews(businesses, current, min_reviews)
    sampled = sample_with_replacement(revs, ["review_id"], sample_fraction, seed)
    agg = F.expr("listagg(nullif(text, ''), ' ') WITHIN GROUP (ORDER BY review_id, copy)")
    profiles = sampled.groupBy("business_id").agg(F.coalesce(agg, F.lit("")).alias("reviews"))
    return write_csv(profiles, out_path)


def clean_profiles_job(spark: SparkSession, reviews: DataFrame, key: str, training_path: str,
                       word_list_path: str, out_path: str, in_parts: bool = False) -> str:
    """Fit the spelling model, clean the profiles that ``reviews`` make up and write them as CSV.

    ``in_parts`` writes a row per review instead of one per profile, so that
    no row grows with a restaurant's number of reviews.
    """
    from palate.operators.text import spell_model
    model = spell_model(_read(spark, training_path, TRAINING_TEXT),
                        _read(spark, word_list_path, WORD_LIST))
    if in_parts:
        return write_csv(clean_profile_parts(reviews, model, key).select(key, F.col("text").alias("reviews")), out_path)
    return write_csv(clean_profiles(reviews, model, key), out_path)


def clean_reviews_job(spark: SparkSession, reviews_path: str, training_path: str,
                      word_list_path: str, out_path: str) -> str:
    """Clean every current review once and write the table (replaced whole)."""
    from palate.operators.text import spell_model
    current = current_reviews(_read(spark, reviews_path, REVIEWS), ["review_id", "text"])
    model = spell_model(_read(spark, training_path, TRAINING_TEXT),
                        _read(spark, word_list_path, WORD_LIST))
    clean_review_texts(current, model).write.mode("overwrite").parquet(out_path)
    return out_path


def recommend_job(spark: SparkSession, reviews_path: str, businesses_path: str, users_path: str,
                  training_path: str, word_list_path: str, out_path: str, source: str = "parquet",
                  **params) -> DataFrame:
    """Recommendations written as '[user_name,user_id,business_name,business_id]' lines.

    Returns the recommendation rows (with score) read back from a Parquet
    copy written next to the text lines.
    """
    current = current_reviews(_read(spark, reviews_path, REVIEWS, source),
                              ["review_id", "user_id", "business_id", "stars", "text"])
    recs = recommend(current, _read(spark, businesses_path, BUSINESSES, source),
                     _read(spark, users_path, USERS, source), _read(spark, training_path, TRAINING_TEXT),
                     _read(spark, word_list_path, WORD_LIST), **params)
    recs.write.mode("overwrite").parquet(f"{out_path}/rows")
    rows = spark.read.parquet(f"{out_path}/rows")
    write_lines(rows.select(bracket_line("user_name", "user_id", "business_name", "business_id")
                            .alias("value")), f"{out_path}/lines", mode="overwrite")
    return rows


def word_count_job(spark: SparkSession, text_path: str, out_path: str) -> str:
    """Count words of a text corpus and write '(word,count)' lines into one file."""
    counts = word_counts(read_lines(spark, text_path))
    return write_lines(counts.select(pair_line("word", "count").alias("value")), out_path,
                       single_file=True)


def ingest_reviews_job(spark: SparkSession, reviews_path: str, table_path: str,
                       quarantine_path: str) -> tuple[str, str]:
    """Typed table of valid current reviews, and the rejects with their reason.

    Both outputs are replaced whole, so a rerun (or a rerun after a stop)
    yields the same tables.
    """
    # The current versions feed both outputs; a reliable checkpoint in the
    # shared checkpoint folder keeps the shuffle from running twice and
    # survives the loss of an executor.
    shared_root(spark)
    current = current_reviews(_read(spark, reviews_path, REVIEWS)).checkpoint(eager=True)
    valid_reviews(current).write.mode("overwrite").parquet(table_path)
    rejected_reviews(current).write.mode("overwrite").parquet(quarantine_path)
    return table_path, quarantine_path


def ingest_businesses_job(spark: SparkSession, businesses_path: str, table_path: str) -> str:
    conform_businesses(_read(spark, businesses_path, BUSINESSES)) \
        .write.mode("overwrite").parquet(table_path)
    return table_path


def ingest_users_job(spark: SparkSession, users_path: str, table_path: str) -> str:
    conform_users(_read(spark, users_path, USERS)).write.mode("overwrite").parquet(table_path)
    return table_path


def clean_profile_file_job(spark: SparkSession, profiles_path: str, key: str, training_path: str,
                           word_list_path: str, out_path: str) -> str:
    """Clean a CSV of raw profiles ``(key, reviews)`` and write the cleaned profiles as CSV.

    Each profile text is tokenised as a whole; prefer :func:`clean_profiles_job`
    when the reviews are at hand, since it never handles a whole profile in
    one row.
    """
    from palate.operators.text import clean_tokens, normalize_tokens, reassemble, spell_model
    profiles = read_profiles_csv(spark, profiles_path, key)
    model = spell_model(_read(spark, training_path, TRAINING_TEXT),
                        _read(spark, word_list_path, WORD_LIST))
    tokens = normalize_tokens(profiles.select(key, F.col("reviews").alias("text")), key)
    cleaned = reassemble(clean_tokens(tokens, model), profiles.select(key), key, out="reviews")
    return write_csv(cleaned, out_path)


def recommend_from_profiles_job(spark: SparkSession, user_profiles_path: str,
                                business_profiles_path: str, businesses_path: str, users_path: str,
                                out_path: str, idf_scope: str = "side", min_df: int = 2,
                                sample_fraction: float | None = None, seed: int = 0,
                                num_buckets: int | None = None) -> DataFrame:
    """Recommend from cleaned profile CSVs (one per side, whole or in parts) and the listings.

    Terms are the space-separated words of each cleaned profile.
    ``sample_fraction`` optionally samples business profiles with
    replacement first (each copy counts as a document).  Writes bracketed
    text lines and returns the recommendation rows.
    """
    from palate.operators.sampling import sample_with_replacement
    from palate.operators.similarity import attach_names, best_per_key
    from palate.operators.vectors import term_frequency
    from palate.plans.recommend import Side, hashed, user_business_scores
    users_p = read_profiles_csv(spark, user_profiles_path, "user_id")
    biz_p = read_profiles_csv(spark, business_profiles_path, "business_id")
    if sample_fraction is not None:
        biz_p = (sample_with_replacement(biz_p, ["business_id"], sample_fraction, seed)
                 .withColumn("business_id", F.concat_ws("#", "business_id", F.col("copy").cast("string")))
                 .drop("copy"))
    user = Side("user_id", users_p.select("user_id").distinct(), term_frequency(users_p, "user_id"))
    business = Side("business_id", biz_p.select("business_id").distinct(), term_frequency(biz_p, "business_id"))
    if num_buckets:
        user, business = hashed(user, num_buckets), hashed(business, num_buckets)
    scores = user_business_scores(user, business, idf_scope, min_df)
    if sample_fraction is not None:
        scores = scores.withColumn("business_id", F.split("business_id", "#")[0])
    best = best_per_key(scores, "user_id", "business_id")
    recs = attach_names(best, _read(spark, users_path, USERS), _read(spark, businesses_path, BUSINESSES))
    recs.write.mode("overwrite").parquet(f"{out_path}/rows")
    rows = spark.read.parquet(f"{out_path}/rows")
    write_lines(rows.select(bracket_line("user_name", "user_id", "business_name", "business_id")
                            .alias("value")), f"{out_path}/lines", mode="overwrite")
    return rows


def read_profiles_csv(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Profiles written by the profile jobs; an empty profile may read back as null."""
    df = read_csv_typed(spark, path, profile_schema(key))
    return df.withColumn("reviews", F.coalesce(F.col("reviews"), F.lit("")))
