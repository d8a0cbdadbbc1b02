"""Operators over the business and user listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions.text import strip_space

RESTAURANT_LABEL = "Restaurant"


def is_open_restaurant(category: str = RESTAURANT_LABEL):
    """Open (``is_open = 1``) with ``category`` as a case-sensitive substring."""
    return (F.col("is_open") == 1) & F.coalesce(F.col("categories").contains(category), F.lit(False))


def open_restaurants(businesses: DataFrame, category: str = RESTAURANT_LABEL) -> DataFrame:
    """One row per open restaurant: business_id and its lowest qualifying name."""
    return (businesses.where(is_open_restaurant(category) & F.col("business_id").isNotNull())
            .groupBy("business_id").agg(F.min("name").alias("name")))


def business_names(businesses: DataFrame) -> DataFrame:
    """One display name per business: the lowest non-null name of its rows."""
    return (businesses.where(F.col("business_id").isNotNull())
            .groupBy("business_id").agg(F.min("name").alias("business_name")))


def user_names(users: DataFrame) -> DataFrame:
    """One display name per user (the listing is keyed by user_id)."""
    return (users.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("name").alias("user_name")))


def split_labels(text, sep: str):
    """Split on a literal separator, trim each piece, drop empty pieces."""
    pieces = F.split(text, sep)
    return F.filter(F.transform(pieces, strip_space), lambda s: s != "")


def category_labels(businesses: DataFrame) -> DataFrame:
    """Distinct business_id, label over all rows of a business, labels as written."""
    return businesses.select("business_id", F.explode(split_labels(F.col("categories"), ";")).alias("label")).distinct()


def conform_businesses(businesses: DataFrame, category: str = RESTAURANT_LABEL) -> DataFrame:
    """One typed row per business with its category labels split out.

    Among repeated rows of a business the one with the lowest name wins
    (repeats are expected to be identical).
    """
    pick = F.min(F.struct("name", "city", "is_open", "categories"))
    one = (businesses.where(F.col("business_id").isNotNull())
           .groupBy("business_id").agg(pick.alias("b")))
    cats = F.col("b.categories")
    return one.select(
        "business_id",
        F.col("b.name").alias("name"),
        F.col("b.city").alias("city"),
        F.col("b.is_open").alias("is_open"),
        F.when(cats.isNull(), F.array().cast("array<string>"))
        .otherwise(split_labels(cats, ";")).alias("categories_list"),
        F.coalesce(cats.contains(category), F.lit(False)).alias("is_restaurant"),
    )


def conform_users(users: DataFrame) -> DataFrame:
    """Users with friends and elite years parsed into lists ('None' is empty; a malformed year is null)."""
    friends = F.when(strip_space("friends") == "None", F.array().cast("array<string>")) \
        .otherwise(split_labels(F.col("friends"), ","))
    elite = F.when(strip_space("elite") == "None", F.array().cast("array<int>")) \
        .otherwise(F.transform(split_labels(F.col("elite"), ","), lambda s: s.try_cast("int")))
    return (users.select("user_id", "name", "review_count",
                         F.coalesce(friends, F.array().cast("array<string>")).alias("friend_ids"),
                         F.coalesce(elite, F.array().cast("array<int>")).alias("elite_years"))
            .withColumn("n_friends", F.size("friend_ids"))
            .select("user_id", "name", "review_count", "friend_ids", "n_friends", "elite_years"))


def top_users(users: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the largest numeric review_count, nulls last, ties by user_id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, never a full sort.
    """
    return (users.select("user_id", "name", "review_count")
            .orderBy(F.col("review_count").desc_nulls_last(), F.col("user_id").asc_nulls_last())
            .limit(k))


TOP_USERS_SQL = """
SELECT user_id, name, review_count
FROM {view}
ORDER BY review_count DESC NULLS LAST, user_id ASC NULLS LAST
LIMIT {k}
"""


def top_users_sql(users: DataFrame, view: str = "user_listing", k: int = 10) -> DataFrame:
    """The top-users question asked in SQL over a named view of the listing."""
    users.createOrReplaceTempView(view)
    return users.sparkSession.sql(TOP_USERS_SQL.format(view=view, k=int(k)))


def load_word_list(word_list: DataFrame) -> DataFrame:
    """Dictionary words trimmed, lower-cased, non-empty and distinct."""
    w = F.lower(strip_space("word"))
    return word_list.select(w.alias("word")).where(F.col("word") != "").distinct()
