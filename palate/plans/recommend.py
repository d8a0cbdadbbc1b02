"""The recommender: TF-IDF profiles of users and restaurants matched by cosine.

User side: the positive current reviews of the cohort users.  Business side:
all current reviews of popular open restaurants.  Term counts are taken
straight from cleaned review tokens; the count of a term in a profile equals
its count in the joined profile text, so no profile string is ever built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions.text import normalized_tokens
from palate.operators.listings import open_restaurants
from palate.operators.nearest import nearest
from palate.operators.profiles import cohort_users, reviews_of
from palate.operators.reviews import count_by, positive_reviews
from palate.operators.similarity import DEFAULT_PAIRS_PER_TASK, attach_names, cosine_pairs
from palate.operators.text import cleaning_map, spell_model
from palate.operators.vectors import fit_idf, hashed_term_frequency, tfidf
from palate.session import materialize, store


def token_counts(reviews: DataFrame, key: str) -> DataFrame:
    """Normalised token occurrences per document: key, token, n (pre-aggregated)."""
    return (reviews.select(key, F.explode(normalized_tokens("text")).alias("token"))
            .groupBy(key, "token").agg(F.count(F.lit(1)).alias("n")))


def clean_term_counts(counts: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Map tokens to clean terms and add up: key, term, tf."""
    return (counts.join(mapping, "token").groupBy(key, "term")
            .agg(F.sum("n").cast("long").alias("tf")))


@dataclass
class Side:
    """One side of the match: its documents and their clean term counts."""
    key: str
    docs: DataFrame
    tf: DataFrame


def build_sides(user_reviews: DataFrame, user_docs: DataFrame, business_reviews: DataFrame,
                business_docs: DataFrame, model: DataFrame) -> tuple[Side, Side]:
    """Clean term counts of both sides through one shared token-to-term table.

    Token counts are stored: they feed both the token-to-term map and
    the term counts, and are much smaller than the review texts.  So are term
    counts, which document frequencies and weights are taken from.
    """
    uc = store(token_counts(user_reviews, "user_id"))
    bc = store(token_counts(business_reviews, "business_id"))
    tokens = uc.select("token").unionByName(bc.select("token"))
    mapping = cleaning_map(tokens, model)
    return (Side("user_id", user_docs.select("user_id"), store(clean_term_counts(uc, mapping, "user_id"))),
            Side("business_id", business_docs.select("business_id"),
                 store(clean_term_counts(bc, mapping, "business_id"))))


def hashed(side: Side, num_buckets: int) -> Side:
    """The side with terms replaced by their hash buckets (as strings in ``term``).

    Stored so the hash runs once per distinct term, not once per reader.
    """
    tf = store(hashed_term_frequency(side.tf, side.key, num_buckets)
               .select(side.key, F.col("bucket").cast("string").alias("term"), "tf"))
    return Side(side.key, side.docs, tf)


def side_weights(user: Side, business: Side, idf_scope: str = "side",
                 min_df: int = 2) -> tuple[DataFrame, DataFrame]:
    """TF-IDF weights of both sides, IDF fitted per side or over both together."""
    if idf_scope == "side":
        u_idf = fit_idf(user.tf, user.docs, user.key, min_df)
        b_idf = fit_idf(business.tf, business.docs, business.key, min_df)
    elif idf_scope == "joint":
        all_tf = (user.tf.select(F.lit("user").alias("side"), F.col(user.key).alias("id"), "term", "tf")
                  .unionByName(business.tf.select(F.lit("business").alias("side"),
                                                  F.col(business.key).alias("id"), "term", "tf")))
        all_docs = (user.docs.select(F.col(user.key).alias("id"))
                    .unionByName(business.docs.select(F.col(business.key).alias("id"))))
        u_idf = b_idf = fit_idf(all_tf, all_docs, "id", min_df)
    else:
        raise ValueError(f"idf_scope must be 'side' or 'joint', not {idf_scope!r}")
    return tfidf(user.tf, u_idf, user.key), tfidf(business.tf, b_idf, business.key)


def user_business_scores(user: Side, business: Side, idf_scope: str = "side", min_df: int = 2,
                         pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """user_id, business_id, score (cosine, 6 places) for every pair sharing a term."""
    uw, bw = side_weights(user, business, idf_scope, min_df)
    return cosine_pairs(uw, bw, "user_id", "business_id", pairs_per_task)


def nearest_businesses(user: Side, business: Side, k: int = 1, idf_scope: str = "side", min_df: int = 2,
                       skip: DataFrame | None = None) -> DataFrame:
    """user_id, business_id, score, rank: the k best of :func:`user_business_scores` per user, without those in ``skip``."""
    uw, bw = side_weights(user, business, idf_scope, min_df)
    return nearest(store(uw), store(bw), "user_id", "business_id", k, skip)


def recommender_sides(current: DataFrame, businesses: DataFrame, training_text: DataFrame,
                      word_list: DataFrame, lo: int | None = 100, hi: int | None = 100,
                      n: int | None = 10, seed: int | str = 0,
                      min_reviews: int = 1000) -> tuple[Side, Side]:
    """Both sides built from the review feed, listings and cleaning inputs.

    The current versions are read by four branches (user counts, user
    reviews, restaurant counts, restaurant reviews), so the narrow table
    they need is materialised once.  The ids on both sides are stored, which
    lets Spark pick their reviews without shuffling texts.
    """
    current = materialize(current.select("user_id", "business_id", "stars", "text"))
    user_docs = store(cohort_users(current, lo, hi, n, seed))
    user_reviews = reviews_of(positive_reviews(current), user_docs, "user_id")
    business_docs = store(popular_business_ids(businesses, current, min_reviews))
    business_reviews = reviews_of(current, business_docs, "business_id")
    model = spell_model(training_text, word_list)
    return build_sides(user_reviews, user_docs, business_reviews, business_docs, model)


def popular_business_ids(businesses: DataFrame, current: DataFrame, min_reviews: int) -> DataFrame:
    rest = open_restaurants(businesses)
    counts = count_by(current.join(rest.select("business_id"), "business_id", "left_semi"),
                      "business_id")
    return counts.where(F.col("n") >= min_reviews).select("business_id")


def recommend(current: DataFrame, businesses: DataFrame, users: DataFrame,
              training_text: DataFrame, word_list: DataFrame, lo: int | None = 100,
              hi: int | None = 100, n: int | None = 10, seed: int | str = 0,
              min_reviews: int = 1000, idf_scope: str = "side", min_df: int = 2,
              num_buckets: int | None = None) -> DataFrame:
    """Best open restaurant per cohort user, with names and score.

    Columns: user_name, user_id, business_name, business_id, score.  Users
    with no positive score get no row.  ``num_buckets`` hashes terms into
    that many buckets before weighting.
    """
    user, business = recommender_sides(current, businesses, training_text, word_list,
                                       lo, hi, n, seed, min_reviews)
    if num_buckets:
        user, business = hashed(user, num_buckets), hashed(business, num_buckets)
    return attach_names(nearest_businesses(user, business, 1, idf_scope, min_df), users, businesses)
