"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns node, component: each linked node with the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Paths
    shrink by half about every round, and a round's table never has more rows than
    there are links.  Each round is written to the shared checkpoint folder.
    Links to oneself and repeated or null links are ignored.
    """
    links = materialize(links.where(F.col(left) != F.col(right))
                        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        links = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = materialize(links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                            .union(least).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select("low", "low").distinct())
