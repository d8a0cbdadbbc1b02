"""Pack documents into token-budget batches of similar length.

Padding is what a batch loses when its rows are stretched to one length.
The lengths that batches may have are chosen by dynamic programming over the
histogram of all lengths, so that the whole corpus needs the least padding
possible with that many buckets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.llm.running import hash_slice, running_total, slice_bits
from palate.llm.tokens import count_tokens
from palate.session import materialize


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths with the least total padding, ascending.

    ``lengths`` are ascending and distinct; each bucket ends at one of them
    and the last bucket at the greatest.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)])
    cost = np.full(n + 1, np.inf)  # padded tokens of the first i lengths
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        reached, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        reached[0] = 0
        for end in range(1, n + 1):
            tries = cost[:end] + (rows[end] - rows[:end]) * float(lengths[end - 1])
            start[end] = tries.argmin()
            reached[end] = tries[start[end]]
        cost = reached
        choices.append(start)
    ends, end = [], n
    for start in reversed(choices):
        if end:
            ends.append(int(lengths[end - 1]))
            end = start[end]
    return ends[::-1]


def pack(docs: DataFrame, key: str = "doc_id", length: str = "n_tokens", buckets: int = 16,
         max_length: int = 8192, batch_tokens: int = 65_536, step: int = 8, seed: int = 23) -> DataFrame:
    """Batches of at most ``batch_tokens`` tokens, padding included.

    One row per part of a document: ``key``, part (from 0), start, n_tokens,
    bucket_length, batch, slot.  A document longer than ``max_length`` is
    cut into parts of that length, so nothing is lost.  A batch is known by
    (bucket_length, batch); its rows take slots from 0 in a shuffled order,
    and only the last batch of a bucket may be short.  Lengths are rounded up to multiples of
    ``step``, which bounds the histogram.  Null and 0 count as length 0 and
    still get a slot; repeated rows are packed as rows of their own.
    """
    total = F.coalesce(F.col(length), F.lit(0)).cast("long")
    parts = F.greatest(F.ceil(total / max_length), F.lit(1)).cast("int")
    rows = (docs.select(F.col(key), total.alias("_all"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
            .withColumn("start", F.col("part").cast("long") * max_length)
            .withColumn("n_tokens", F.least(F.col("_all") - F.col("start"), F.lit(max_length)))
            .withColumn("_steps", F.greatest(F.ceil(F.col("n_tokens") / step), F.lit(1))))
    histogram = sorted((r["_steps"] * step, r["count"]) for r in rows.groupBy("_steps").count().collect())
    ends = best_lengths(*map(np.array, zip(*histogram)), buckets) if histogram else [max_length]
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= end, F.lit(end)) for end in ends])
    bits = slice_bits(sum(n for _, n in histogram))
    placed = running_total(rows.withColumn("bucket_length", bucket).withColumn("_one", F.lit(1))
                           .withColumn("_place", F.xxhash64(F.lit(seed), F.col(key), F.col("part")))
                           .withColumn("_slice", hash_slice(F.col("_place"), bits)),
                           ["bucket_length"], "_slice", ["_place"], "_one", "_nth")
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    return placed.select(key, "part", "start", "n_tokens", "bucket_length",
                         F.floor((F.col("_nth") - 1) / per_batch).alias("batch"), ((F.col("_nth") - 1) % per_batch).alias("slot"))


def pack_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Batches of texts by their exact numbers of tokens, each with one more for its end; see ``pack``."""
    counted = count_tokens(docs, model_file, key, text)
    return pack(materialize(counted.select(key, (F.col("n_tokens") + 1).alias("n_tokens"))), key)
