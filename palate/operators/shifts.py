"""When the ratings of a business changed most, as after a new owner or cook."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMS = ("n", "total", "squares")


def squared_error(n: Column, total: Column, squares: Column) -> Column:
    """Sum of squared differences from the mean."""
    return squares - total * total / n


def rating_shifts(ratings: DataFrame, least: int = 10) -> DataFrame:
    """The split in time of each business's ratings that leaves the lowest squared error around the mean of either side.

    ``ratings`` holds business_id, date and stars.  Each side has at least ``least``
    ratings, those of one date stay together, and ties go to the earliest
    split.  ``explained`` is the share of the error that the split removes.
    Ratings without a date take no part.  Sums run within months first, so
    that a business with very many ratings is spread over many tasks.
    """
    stars = F.col("stars")
    moments = (ratings.where(F.col("date").isNotNull()).groupBy("business_id", F.trunc("date", "month").alias("month"), "date")
               .agg(F.count(stars).alias("n"), F.sum(stars).alias("total"), F.sum(stars * stars).alias("squares")))
    business = Window.partitionBy("business_id")
    earlier = business.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (moments.groupBy("business_id", "month").agg(*(F.sum(c).alias(c) for c in SUMS))
              .select("business_id", "month", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in SUMS),
                      *(F.sum(c).over(business).alias(f"{c}_all") for c in SUMS))
              .where(F.col("n_all") >= 2 * least))
    within = Window.partitionBy("business_id", "month").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    splits = (moments.join(months, ["business_id", "month"])
              .withColumns({f"{c}_before": F.col(f"{c}_earlier") + F.coalesce(F.sum(c).over(within), F.lit(0)) for c in SUMS})
              .withColumns({f"{c}_after": F.col(f"{c}_all") - F.col(f"{c}_before") for c in SUMS})
              .where(F.least("n_before", "n_after") >= least))
    sides = [[F.col(f"{c}_{side}") for c in SUMS] for side in ("before", "after")]
    error, whole = reduce(add, (squared_error(*side) for side in sides)), squared_error(*(F.col(f"{c}_all") for c in SUMS))
    explained = F.when(F.round(whole, 9) > 0, F.round(1 - error / whole, 6)).otherwise(0.0)
    best = F.min(F.struct(F.round(error, 6).alias("error"), F.col("date").alias("since"), "n_before",
                          (F.col("total_before") / F.col("n_before")).alias("mean_before"), "n_after",
                          (F.col("total_after") / F.col("n_after")).alias("mean_after"), explained.alias("explained")))
    return splits.groupBy("business_id").agg(best.alias("best")).select("business_id", "best.*").drop("error")
