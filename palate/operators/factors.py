"""Taste factors of users and restaurants, learned from star ratings alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.operators.sampling import dense_ids
from palate.operators.similarity import top_k_per_key
from palate.session import materialize


def rating_factors(ratings: DataFrame, rank: int = 10, penalty: float = 0.1, rounds: int = 25, seed: int = 7) -> DataFrame:
    """Columns side ('user' or 'business'), id, factors, from ratings (user_id, business_id, stars).

    Alternating least squares: the product of a user's and a restaurant's
    factors approaches the rating, and each rating adds ``penalty`` times
    both squared lengths to the loss.  Each side may have up to 2^31 ids.
    """
    users = materialize(dense_ids(ratings.select("user_id").distinct(), "user_id", id_col="user"))
    items = materialize(dense_ids(ratings.select("business_id").distinct(), "business_id", id_col="item"))
    blocks = ratings.sparkSession.sparkContext.defaultParallelism
    als = ALS(rank=rank, maxIter=rounds, regParam=penalty, seed=seed, userCol="user", itemCol="item", ratingCol="stars",
              numUserBlocks=blocks, numItemBlocks=blocks)
    model = als.fit(ratings.join(users, "user_id").join(items, "business_id").select("user", "item", "stars"))

    def side(name: str, ids: DataFrame, key: str, number: str, found: DataFrame) -> DataFrame:
        return (found.join(ids, found["id"] == ids[number])
                .select(F.lit(name).alias("side"), F.col(key).alias("id"), F.col("features").cast("array<double>").alias("factors")))

    return side("user", users, "user_id", "user", model.userFactors).union(
        side("business", items, "business_id", "item", model.itemFactors))


def best_unseen(factors: DataFrame, seen: DataFrame, k: int = 10, block_rows: int = 4096) -> DataFrame:
    """Each user's ``k`` restaurants with the highest predictions that are not in ``seen`` (user_id, business_id).

    Columns user_id, rank, business_id, prediction.  Users and restaurants are dealt into blocks, and
    a task scores one block of each.
    """
    sizes = {r["side"]: -(-r["count"] // block_rows) for r in factors.groupBy("side").count().collect()}

    def dealt(side: str, other: str) -> DataFrame:
        own, others = F.lit(sizes.get(side, 1)), F.lit(sizes.get(other, 1) - 1)
        return factors.where(F.col("side") == side).select(
            F.col("id").alias(f"{side}_id"), F.col("factors").alias(f"{side}_factors"),
            F.pmod(F.xxhash64("id"), own).cast("int").alias(side), F.explode(F.sequence(F.lit(0), others)).alias(other))

    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(items):
            items = items.sort_values("business_id")
            places, matrix = pd.Index(items["business_id"]), np.stack(items["business_factors"])
            for user, own, known in zip(users["user_id"], users["user_factors"], users["known"]):
                scores = matrix @ own
                rated = places.get_indexer(known)
                scores[rated[rated >= 0]] = -np.inf
                top = np.argsort(-scores, kind="stable")[:k]
                out.extend((user, places[i], scores[i]) for i in top if np.isfinite(scores[i]))
        return pd.DataFrame(out, columns=["user_id", "business_id", "prediction"])

    known = seen.groupBy("user_id").agg(F.collect_set("business_id").alias("known"))
    users = dealt("user", "business").join(known, "user_id", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    found = (users.groupBy("user", "business")
             .cogroup(dealt("business", "user").groupBy("user", "business"))
             .applyInPandas(best, "user_id string, business_id string, prediction double"))
    return top_k_per_key(found, "user_id", "business_id", k, score="prediction").select("user_id", "rank", "business_id", "prediction")
