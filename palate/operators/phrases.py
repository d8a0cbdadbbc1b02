"""Phrases: neighbouring words that occur together more often than chance allows.

Profiles weigh single words, so "ice cream" counts as ice and as cream.  A
log-likelihood test on neighbouring words finds such pairs, and
:func:`join_phrases` turns each of them into one term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palate.functions.text import normalized_tokens
from palate.session import store


def neighbours(texts: DataFrame, text: str = "text") -> DataFrame:
    """Columns first, second, n: how often one word directly follows another."""
    words = texts.select(normalized_tokens(text).alias("w")).where(F.size("w") > 1)
    pairs = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second"))
    return words.select(F.inline(pairs)).toDF("first", "second").groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def log_likelihood(n: Column, r: Column, q: Column, total: Column) -> Column:
    """Twice the log-likelihood ratio of a pair's count ``n``, given those of its first and second word."""
    n, r, q, total = (c.cast("double") for c in (n, r, q, total))
    cells = [(n, r * q / total), (r - n, r * (total - q) / total), (q - n, (total - r) * q / total),
             (total - r - q + n, (total - r) * (total - q) / total)]
    return 2 * sum((F.when(k > 0, k * F.log(k / e)).otherwise(0.0) for k, e in cells), F.lit(0.0))


def find_phrases(texts: DataFrame, stop_words: DataFrame, text: str = "text", least_n: int = 5, least_score: float = 10.83) -> DataFrame:
    """Columns first, second, n, score: pairs without stop words that come up more often than expected.

    10.83 is the test's critical value at a level of 0.1%.  Pairs with stop
    words take part in the counts.
    """
    pairs = store(neighbours(texts, text))
    by_first = pairs.groupBy("first").agg(F.sum("n").alias("r"))
    by_second = pairs.groupBy("second").agg(F.sum("n").alias("q"))
    total = pairs.agg(F.sum("n")).scalar()
    counted = (pairs.where(F.col("n") >= least_n).join(by_first, "first").join(by_second, "second").withColumn("total", total)
               .where(F.col("n").cast("double") * F.col("total") > F.col("r").cast("double") * F.col("q")))
    stops = stop_words.select("word")
    return (counted.join(stops, F.col("first") == F.col("word"), "left_anti").join(stops, F.col("second") == F.col("word"), "left_anti")
            .withColumn("score", F.round(log_likelihood(*map(F.col, ("n", "r", "q", "total"))), 6))
            .where(F.col("score") >= least_score).select("first", "second", "n", "score"))


def join_phrases(texts: DataFrame, phrases: DataFrame, key: str = "review_id", text: str = "text", sign: str = "_") -> DataFrame:
    """Columns ``key``, ``text``: normalised texts in which each phrase is one term, such as ice_cream.

    Where phrases overlap, the one that starts first is joined.  ``key`` is unique.
    """
    words = texts.select(key, normalized_tokens(text).alias("w"))
    seconds = F.transform(F.slice("w", F.lit(2), F.greatest(F.size("w") - 1, F.lit(0))), lambda word, i: F.struct(i.alias("at"), F.element_at("w", i + 1).alias("first"), word.alias("second")))
    found = (words.select(key, F.inline(seconds)).join(phrases.select("first", "second"), ["first", "second"], "left_semi")
             .groupBy(key).agg(F.array_sort(F.collect_list("at")).alias("at")))
    # Keep a start unless the phrase before it takes its first word.
    starts = F.aggregate(F.coalesce("at", F.array().cast("array<int>")), F.array().cast("array<int>"),
                         lambda kept, at: F.when((F.size(kept) == 0) | (F.get(kept, F.size(kept) - 1) < at - 1), F.concat(kept, F.array(at))).otherwise(kept))
    joined = F.transform("w", lambda word, i: F.when(F.array_contains("starts", i), F.concat(word, F.lit(sign), F.get("w", i + 1)))
                         .when(~F.array_contains("starts", i - 1), word))
    return words.join(found, key, "left").withColumn("starts", starts).select(key, F.array_join(joined, " ").alias(text))
