"""Digests: a few short reviews of a business that together say what sets it apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.session import store


def choose_quotes(words: DataFrame, weights: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` reviews per business, each adding the most weight in words not quoted yet.

    ``words`` holds business_id, review_id and term, one row for each distinct
    word of a review that may be quoted; ``weights`` holds business_id, term and weight.  Columns
    business_id, rank, review_id, gain (6 places).  Ties go to the lowest review_id,
    and reviews that add nothing are not chosen.
    """
    weighted = store(words.join(weights, ["business_id", "term"]))
    chosen = []
    for rank in range(1, k + 1):
        left = weighted
        if chosen:
            quoted = weighted.join(reduce(DataFrame.union, chosen), ["business_id", "review_id"], "left_semi")
            left = weighted.join(quoted.select("business_id", "term"), ["business_id", "term"], "left_anti")
        gains = left.groupBy("business_id", "review_id").agg(F.round(F.sum("weight"), 6).alias("gain")).where(F.col("gain") > 0)
        best = gains.groupBy("business_id").agg(F.min(F.struct((-F.col("gain")).alias("loss"), "review_id", "gain")).alias("best"))
        chosen.append(store(best.select("business_id", F.lit(rank).alias("rank"), "best.review_id", "best.gain")))
    return reduce(DataFrame.union, chosen)
