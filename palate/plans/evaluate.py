"""How well review text predicts taste, against plain popularity.

Each test user's latest liked restaurant is hidden, the recommender runs on
the remaining reviews, and the hidden restaurant's place in its ranking is
compared with its place among the most reviewed restaurants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.operators.listings import open_restaurants
from palate.operators.nearest import count_better
from palate.operators.profiles import reviews_of
from palate.operators.reviews import count_by, positive_reviews
from palate.operators.sampling import overall_rank
from palate.plans.recommend import recommender_sides, side_weights
from palate.session import materialize


def latest_liked(liked: DataFrame, least: int = 4) -> DataFrame:
    """user_id, review_id, business_id of the latest review of each user with ``least`` or more; ties to the highest id."""
    latest = F.max_by(F.struct("review_id", "business_id"), F.struct("date", "review_id"))
    return (liked.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), latest.alias("r"))
            .where(F.col("n") >= least).select("user_id", "r.review_id", "r.business_id"))


def hidden_ranks(current: DataFrame, businesses: DataFrame, training_text: DataFrame, word_list: DataFrame,
                 lo: int = 3, min_reviews: int = 3) -> DataFrame:
    """user_id, business_id (hidden), text_rank, popular_rank; a rank is null where the restaurant isn't listed."""
    current = materialize(current.select("review_id", "user_id", "business_id", "stars", "text", "date"))
    restaurants = open_restaurants(businesses)
    hidden = materialize(latest_liked(reviews_of(positive_reviews(current), restaurants, "business_id")))
    remaining = current.join(hidden.select("review_id"), "review_id", "left_anti")
    user, business = recommender_sides(remaining, businesses, training_text, word_list, lo, None, None, 0, min_reviews)
    user_weights, business_weights = side_weights(user, business)
    tested = materialize(user_weights.join(hidden.select("user_id"), "user_id", "left_semi"))
    by_text = (count_better(tested, materialize(business_weights), "user_id", "business_id", hidden.select("user_id", "business_id"))
               .select("user_id", "business_id", (F.col("better") + 1).alias("text_rank")))
    counts = count_by(reviews_of(remaining, restaurants, "business_id"), "business_id").where(F.col("n") >= min_reviews)
    popular = overall_rank(counts, "n", "business_id", "popular_rank").select("business_id", "popular_rank")
    return (hidden.join(by_text, ["user_id", "business_id"], "left").join(popular, "business_id", "left")
            .select("user_id", "business_id", "text_rank", "popular_rank"))


def hit_rates(ranks: DataFrame, tops: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """ranking ('text' or 'popular'), top, share of test users whose hidden restaurant is among the first ``top``."""
    places = F.array(*[F.struct(F.lit(name).alias("ranking"), F.col(f"{name}_rank").alias("place")) for name in ("text", "popular")])
    return (ranks.select(F.inline(places)).select("*", F.explode(F.array(*map(F.lit, tops))).alias("top"))
            .groupBy("ranking", "top").agg(F.avg(F.coalesce(F.col("place") <= F.col("top"), F.lit(False)).cast("double")).alias("share")))
