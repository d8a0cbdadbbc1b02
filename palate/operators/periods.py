"""Frequent words of any period, from small monthly summaries.

A summary holds a month's number of words and the counts of those that make
up a certain share of them, so it has at most 1 / share rows, however long the
texts are.  Summaries of several months add up: a word that is missing in some of them
is undercounted by less than that share of all words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_summaries(words: DataFrame, share: float = 1 / 4000) -> DataFrame:
    """Columns month, word, n, month_total from one row per word with its ``date``."""
    counts = words.groupBy(F.trunc("date", "month").alias("month"), F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("month").agg(F.sum("n").alias("month_total"))
    return counts.join(totals, "month").where(F.col("n") >= share * F.col("month_total"))


def frequent_words(summaries: DataFrame, months: int = 12, least_share: float = 0.0005) -> DataFrame:
    """Columns month, word, n, total: the frequent words of the ``months`` months that end with each month.

    A word has a row if what the summaries hold of it is at least
    ``least_share`` of the period's words.  ``total`` is exact, and ``n`` is
    at most the true count.  Months without words end no period.
    """
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i))).alias("end")
    sizes = summaries.select("month", "month_total").distinct()
    totals = (sizes.select(ends, "month_total").groupBy("end").agg(F.sum("month_total").alias("total"))
              .join(sizes.select(F.col("month").alias("end")), "end", "left_semi"))
    return (summaries.select(ends, "word", "n").groupBy("end", "word").agg(F.sum("n").alias("n")).join(totals, "end")
            .where(F.col("n") >= least_share * F.col("total")).select(F.col("end").alias("month"), "word", "n", "total"))
