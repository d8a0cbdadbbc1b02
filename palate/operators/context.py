"""Correct misspelt words by their neighbours.

Where several known words are one edit away from a token, the most frequent
one is often wrong.  Counts of word pairs from training prose tell which
candidate fits between its neighbours, and the best path through each text
chooses all words together.  Words with a single candidate part a text into
short stretches that don't depend on each other, so only stretches with a
choice are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions.text import normalized_tokens
from palate.operators.phrases import neighbours
from palate.operators.text import spell_candidates
from palate.session import materialize, store


def candidates(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Columns token, words: an array of (word, freq) for each distinct token; tokens without candidates have themselves."""
    distinct = store(tokens.select("token").distinct())
    found = spell_candidates(distinct, model).groupBy("token").agg(F.sort_array(F.collect_set(F.struct("word", "freq"))).alias("words"))
    own = F.array(F.struct(F.col("token").alias("word"), F.coalesce("freq", F.lit(1)).cast("long").alias("freq")))
    return (distinct.join(found, "token", "left").join(model.toDF("known", "freq"), F.col("token") == F.col("known"), "left")
            .select("token", F.coalesce("words", own).alias("words")))


def best_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best word at each place of a stretch.

    Rows are sorted by text and place and hold the steps to a place: from
    (the word before it), to and score.  Places that follow each other make up a stretch.
    """
    def chosen(stretch: list[tuple], reached: list[dict]) -> list[tuple]:
        word = max(reached[-1], key=lambda w: reached[-1][w][0]) if reached else None
        words = []
        for row, found in zip(reversed(stretch), reversed(reached)):
            words.append((*row, word))
            word = found[word][1]
        return words

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        keys, places, words = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(keys, pa.string()), pa.array(places, pa.int32()), pa.array(words, pa.string())], names=["key", "pos", "word"])

    stretch, reached = [], []
    for batch in batches:
        out = []
        for key, place, steps in zip(*(column.to_pylist() for column in batch.columns)):
            if not stretch or stretch[-1] != (key, place - 1):
                out += chosen(stretch, reached)
                stretch, reached = [], []
            before, found = reached[-1] if reached else {}, {}
            for step in steps:
                score = step["score"] + (before[step["from"]][0] if before else 0.0)
                if step["to"] not in found or score > found[step["to"]][0]:
                    found[step["to"]] = (score, step["from"])
            stretch.append((key, place))
            reached.append(found)
        yield packed(out)
    yield packed(chosen(stretch, reached))


def correct_in_context(texts: DataFrame, training_text: DataFrame, model: DataFrame, key: str = "review_id") -> DataFrame:
    """Columns ``key``, pos, token, corrected: one row per normalised token.

    A text's first word scores the log of its share in ``model``; each later
    word the log of how often it follows the word chosen before it, smoothed
    by its share.  The words with the highest sum are chosen.  ``key`` is a unique text.

    Each token is paired with the one before it inside its text, and only
    places with a choice are gathered by text: all others are corrected where they are.
    """
    model = store(model.select("word", "freq"))
    arrays = materialize(texts.select(key, normalized_tokens("text").alias("w")).where(F.size("w") > 0))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("w", F.lit(1), F.size("w") - 1))
    tokens = (arrays.select(key, F.posexplode(F.arrays_zip(F.col("w").alias("token"), before.alias("before"))).alias("pos", "t"))
              .select(key, "pos", F.col("t.token").alias("token"), F.col("t.before").alias("before")))
    follows = store(neighbours(training_text, "value"))
    total = model.agg(F.sum("freq")).scalar()
    words = store(candidates(tokens, model))
    open_tokens = store(words.where(F.size("words") > 1).select("token"))
    marked = (tokens.join(open_tokens.withColumn("open", F.lit(True)), "token", "left")
              .join(open_tokens.select(F.col("token").alias("before"), F.lit(True).alias("open_before")), "before", "left"))
    places = store(marked.where("open OR open_before").select(key, "pos", "token", "before", "open"))
    steps = (places.join(words, "token").select(key, "pos", "before", F.inline("words")).toDF(key, "pos", "before", "to", "freq")
             .join(words.select(F.col("token").alias("before"), F.col("words.word").alias("froms")), "before", "left")
             .select(key, "pos", "to", "freq", F.explode_outer("froms").alias("from")))
    starts = follows.groupBy("first").agg(F.sum("n").alias("starts")).withColumnRenamed("first", "from")
    share = F.col("freq") / F.col("total")
    score = F.when(F.col("from").isNull(), F.log(share)).otherwise(
        F.log((F.coalesce("n", F.lit(0)) + share) / (F.coalesce("starts", F.lit(0)) + 1)))
    scored = (steps.join(follows.toDF("from", "to", "n"), ["from", "to"], "left").join(starts, "from", "left").withColumn("total", total)
              .groupBy(key, "pos").agg(F.sort_array(F.collect_list(F.struct("from", "to", score.alias("score")))).alias("steps")))
    chosen = (scored.repartition(key).sortWithinPartitions(key, "pos").mapInArrow(best_paths, "key string, pos int, word string")
              .withColumnRenamed("key", key))
    only = words.where(F.size("words") == 1).select("token", F.col("words")[0]["word"].alias("only"))
    return (tokens.join(only, "token").select(key, "pos", "token", F.col("only").alias("corrected"))
            .union(places.where("open").join(chosen, [key, "pos"]).select(key, "pos", "token", "word")))
