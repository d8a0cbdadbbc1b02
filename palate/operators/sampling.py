"""Repeatable sampling and dense numbering.

Random choices are derived from a hash of (seed, key), never from row
position or partition, so the same seed and input give the same result on
any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palate.functions.hashing import unit_hash


def _key(cols: list[str]):
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def poisson_cdf(rate: float, tail: float = 1e-15) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until the remaining mass is below ``tail``."""
    out, term, k = [], math.exp(-rate), 0
    if term == 0:
        raise ValueError(f"a rate of {rate} is too large to sample with")
    total = term
    while True:
        out.append(total)
        if 1.0 - total < tail or (k > rate and term < tail):
            return out
        k += 1
        term *= rate / k
        total += term


def sample_with_replacement(df: DataFrame, key_cols: list[str], fraction: float,
                            seed: int | str, copy_col: str = "copy") -> DataFrame:
    """Each row appears c times, c ~ Poisson(fraction) drawn from a hash of its key.

    Copies are numbered 1..c in ``copy_col``.  This is a narrow
    transformation: no shuffle, and no dependence on partitioning.
    """
    cdf = F.array(*[F.lit(float(x)) for x in poisson_cdf(fraction)])
    u = unit_hash(_key(key_cols), seed)
    copies = F.size(F.filter(cdf, lambda x: x <= u))
    return (df.withColumn("_c", copies)
            .withColumn(copy_col, F.explode(F.when(F.col("_c") > 0, F.sequence(F.lit(1), F.col("_c")))
                                            .otherwise(F.array().cast("array<int>"))))
            .drop("_c"))


def sample_without_replacement(df: DataFrame, key_cols: list[str], fraction: float,
                               seed: int | str) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (hash of its key)."""
    return df.where(unit_hash(_key(key_cols), seed) < F.lit(float(fraction)))


def choose_n(df: DataFrame, key: str, n: int, seed: int | str) -> DataFrame:
    """A repeatable choice of ``min(n, rows)`` rows: the n smallest seeded hashes.

    Plans as a per-partition top-n and a merge of n rows per partition.
    """
    return (df.withColumn("_h", unit_hash(F.col(key), seed))
            .orderBy(F.col("_h"), F.col(key)).limit(n).drop("_h"))


def overall_rank(df: DataFrame, value: str, key: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: each row's position by ``value`` descending, then ``key`` (a unique string), from 1.

    Rows of one value are numbered in slices whose keys share their first two
    characters; sums over the small tables of values and slices give each
    slice its start.  No step puts all rows in one task.
    """
    rows = df.withColumn("_slice", F.substring(key, 1, 2))
    slices = rows.groupBy(value, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(value).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    higher = slices.groupBy(value).agg(F.sum("_n").alias("_n")).select(value, F.sum("_n").over(above).alias("_higher"))
    starts = slices.select(value, "_slice", F.sum("_n").over(before).alias("_start"))
    nth = F.row_number().over(Window.partitionBy(value, "_slice").orderBy(key))
    return (rows.withColumn("_nth", nth).join(starts, [value, "_slice"]).join(higher, value)
            .withColumn(rank, F.col("_nth") + F.coalesce("_start", F.lit(0)) + F.coalesce("_higher", F.lit(0)))
            .drop("_slice", "_nth", "_start", "_higher"))


def dense_ids(df: DataFrame, key: str, offset: int = 0, buckets: int = 4096,
              id_col: str = "idx") -> DataFrame:
    """Number rows consecutively from ``offset`` with no gaps, the same on every run.

    Rows are spread over ``buckets`` hash buckets of the key; the numbers
    depend on how many, so that is a fixed number and no session setting.  Each bucket is numbered in key order by a window
    partitioned by bucket, and bucket start offsets come from a running sum
    over the small table of per-bucket counts.  No step puts all rows in
    one task.
    """
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_b",
        (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_b").orderBy(F.col(key))))
    return (numbered.join(starts, "_b")
            .withColumn(id_col, (F.lit(offset) + F.coalesce(F.col("_start"), F.lit(0))
                                 + F.col("_rn") - 1).cast("long"))
            .drop("_b", "_start", "_rn"))
