"""Upsert a growing feed into a keyed table in successive batches.

The table has a partition for each ingestion month, and the feed is taken in by
batches of whole months.  A record beside the table says what was merged: the months,
their numbers of feed rows and their latest ``ingested_at``.  A month that has
changed since, or was never merged, replaces its partition.  A run that stops
part-way therefore resumes with what is missing, and nothing is stored twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from palate.operators.reviews import REVIEW_COLUMNS, current_reviews


def months_of(feed: DataFrame) -> DataFrame:
    """Per ingestion month: its first day, number of rows and latest ``ingested_at``.

    There are as many rows as months in the feed, however large it is.
    """
    return (feed.groupBy(F.trunc("ingested_at", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("latest")))


def grouped(months: list[Row], rows_per_batch: int) -> list[list[Row]]:
    """Successive months together, up to ``rows_per_batch`` rows.

    A larger month is a batch of its own, and so are rows without a month, which come first.
    """
    batches, size = [], 0
    for month in months:
        if not batches or size + month.n > rows_per_batch or batches[-1][-1].month is None:
            batches.append([])
            size = 0
        batches[-1].append(month)
        size += month.n
    return batches


def rows_in(feed: DataFrame, months: list[Row]) -> DataFrame:
    """The feed's rows of one batch; bounds on ``ingested_at`` let the scan skip files."""
    at = F.col("ingested_at")
    if months[0].month is None:
        return feed.where(at.isNull())
    kind = feed.schema["ingested_at"].dataType
    end = (months[-1].month + dt.timedelta(days=32)).replace(day=1)
    return feed.where((at >= F.lit(months[0].month).cast(kind)) & (at < F.lit(end).cast(kind))
                      & F.trunc(at, "month").isin([r.month for r in months]))


def replace_months(rows: DataFrame, path: str) -> None:
    """Write the partitions of the months in ``rows``; other months stay as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def merge_in_batches(spark: SparkSession, feed: DataFrame, root: str, stop_after: int | None = None,
                     rows_per_batch: int = 100_000_000) -> DataFrame:
    """Apply new and changed months in order; returns the keyed table of current versions.

    A stopped run repeats at most one batch, so ``rows_per_batch`` weighs lost work against the number of jobs.
    """
    table, record = f"{root}/reviews", f"{root}/merged"
    found = months_of(feed).orderBy("month")
    replace_months(found.limit(0), record)  # makes an empty record for the first run
    merged = {(r.month, r.n, r.latest) for r in spark.read.schema(found.schema).parquet(record).collect()}
    todo = [r for r in found.collect() if (r.month, r.n, r.latest) not in merged]
    month = F.trunc("ingested_at", "month").alias("month")
    for months in grouped(todo, rows_per_batch)[:stop_after]:
        # An older version is left out only for a later one, which stays in the feed and so in its own month.
        replace_months(current_reviews(rows_in(feed, months)).select("*", month), table)
        replace_months(spark.createDataFrame(months, found.schema).coalesce(1), record)
    replace_months(current_reviews(feed.limit(0)).select("*", month), table)
    return current_reviews(spark.read.schema(feed.select(*REVIEW_COLUMNS).schema).parquet(table))
