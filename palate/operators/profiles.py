"""Cohorts and profiles: who is scored, and the text that describes them.

A *profile* is one row per user or business holding the texts of its
selected reviews joined by single spaces in ``review_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.operators.listings import open_restaurants
from palate.operators.reviews import count_by, positive_reviews
from palate.operators.sampling import choose_n


def concat_texts(df: DataFrame, key: str, text: str = "text", order: str = "review_id",
                 out: str = "reviews") -> DataFrame:
    """One row per key: its non-empty texts joined by spaces in ``order`` order.

    Null and empty texts are skipped; a key with none gets an empty string.
    This is the only operator that builds a whole profile string, and it is
    used only where that string is the requested output.
    """
    agg = F.expr(f"listagg(nullif({text}, ''), ' ') WITHIN GROUP (ORDER BY {order})")
    return df.groupBy(key).agg(F.coalesce(agg, F.lit("")).alias(out))


def user_positive_counts(current: DataFrame) -> DataFrame:
    """Positive current reviews per user."""
    return count_by(positive_reviews(current), "user_id")


def users_in_range(counts: DataFrame, lo: int | None = 100, hi: int | None = 100) -> DataFrame:
    """Users whose positive count n satisfies lo <= n <= hi (either bound may be None)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("n") >= lo)
    if hi is not None:
        cond = cond & (F.col("n") <= hi)
    return counts.where(cond)


def businesses_with_min_count(open_rest: DataFrame, counts: DataFrame,
                              min_reviews: int = 1000) -> DataFrame:
    """Open restaurants with at least ``min_reviews`` current reviews of any rating."""
    return (counts.where(F.col("n") >= min_reviews)
            .join(open_rest.select("business_id"), "business_id", "left_semi")
            .select("business_id", "n"))


def reviews_of(reviews: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi join: the reviews whose ``key`` is in ``keys`` (membership only)."""
    return reviews.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def cohort_users(current: DataFrame, lo: int | None = 100, hi: int | None = 100,
                 n: int | None = 10, seed: int | str = 0) -> DataFrame:
    """Qualifying users (lo <= positive reviews <= hi), then a repeatable choice of n."""
    qualifying = users_in_range(user_positive_counts(current), lo, hi).select("user_id")
    return qualifying if n is None else choose_n(qualifying, "user_id", n, seed)


def cohort_reviews(current: DataFrame, lo: int | None = 100, hi: int | None = 100,
                   n: int | None = 10, seed: int | str = 0) -> DataFrame:
    """Positive current reviews of the cohort users: review_id, user_id, text."""
    users = cohort_users(current, lo, hi, n, seed)
    return reviews_of(positive_reviews(current), users, "user_id") \
        .select("review_id", "user_id", "text")


def popular_restaurant_reviews(businesses: DataFrame, current: DataFrame,
                               min_reviews: int = 1000) -> DataFrame:
    """Current reviews of open restaurants with at least ``min_reviews`` reviews."""
    rest = open_restaurants(businesses)
    of_rest = reviews_of(current, rest, "business_id")
    popular = count_by(of_rest, "business_id").where(F.col("n") >= min_reviews)
    return reviews_of(of_rest, popular, "business_id").select("review_id", "business_id", "text")


def user_profiles(current: DataFrame, lo: int | None = 100, hi: int | None = 100,
                  n: int | None = 10, seed: int | str = 0) -> DataFrame:
    """user_id and the joined texts of the user's positive current reviews."""
    return concat_texts(cohort_reviews(current, lo, hi, n, seed), "user_id")


def business_profiles(businesses: DataFrame, current: DataFrame,
                      min_reviews: int = 1000) -> DataFrame:
    """business_id and the joined texts of all its current reviews."""
    return concat_texts(popular_restaurant_reviews(businesses, current, min_reviews), "business_id")
