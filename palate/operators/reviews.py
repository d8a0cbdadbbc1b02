"""Operators over the review feed: current versions, validation, counts.

The feed repeats rows: exact re-deliveries, and edited versions of a review
that arrive later under the same ``review_id``.  The *current* version of a
review is its row with the latest ``ingested_at``; rows that share both
``review_id`` and ``ingested_at`` are identical, so the choice is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions.text import is_valid_rating, parse_number

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "text",
                  "date", "ingested_at"]


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``: its latest delivered version.

    Only ``columns`` (default: all review columns) travel through the
    shuffle.  ``max_by`` is a partial aggregate, so repeated deliveries
    collapse on the map side before the exchange.  A version without
    ``ingested_at`` counts as the earliest.
    """
    cols = [c for c in (columns or REVIEW_COLUMNS) if c not in ("review_id", "ingested_at")]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols + ["ingested_at"]]), F.struct("ingested_at"))
    out = (reviews.where(F.col("review_id").isNotNull())
           .groupBy("review_id").agg(latest.alias("r")))
    wanted = columns or REVIEW_COLUMNS
    return out.select(*[F.col("review_id") if c == "review_id" else F.col(f"r.{c}").alias(c)
                        for c in wanted])


def positive_reviews(current: DataFrame, above: float = 3.0) -> DataFrame:
    """Reviews whose rating, trimmed, parses to a number strictly above ``above``.

    Unparsable, empty and null ratings are dropped without error; ``stars``
    becomes the parsed double.
    """
    parsed = parse_number("stars")
    return (current.withColumn("stars", parsed)
            .where(F.col("stars") > F.lit(above)))


def reject_reason():
    """The first failed rule: missing_user, missing_business, bad_stars; null if valid."""
    return (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
            .when(F.col("business_id").isNull(), F.lit("missing_business"))
            .when(~is_valid_rating("stars"), F.lit("bad_stars")))


def with_reject_reason(current: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed validation rule, or null for a valid row."""
    return current.withColumn("reason", reject_reason())


def valid_reviews(current: DataFrame) -> DataFrame:
    """Valid current reviews with ``stars`` parsed to a double in [1, 5]."""
    return (with_reject_reason(current).where(F.col("reason").isNull()).drop("reason")
            .withColumn("stars", parse_number("stars")))


def rejected_reviews(current: DataFrame) -> DataFrame:
    """Current reviews failing validation: review_id, raw stars and reason."""
    return (with_reject_reason(current).where(F.col("reason").isNotNull())
            .select("review_id", "stars", "reason"))


def dedupe_exact(reviews: DataFrame) -> DataFrame:
    """Drop exact re-deliveries: rows equal in every column are kept once."""
    return reviews.dropDuplicates()


def count_by(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
