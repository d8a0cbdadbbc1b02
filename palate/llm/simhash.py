"""SimHash fingerprints and groups of near-duplicate texts.

Fingerprints link when they differ in few bits.  Each is embedded as the
number of set bits in each of its 32 two-bit segments.  The Manhattan
distance of two embeddings never exceeds the bit distance, so it bounds the
search: embeddings cut into bands within distance d differ in at most d
bands, and a grid over every choice of the other bands brings each such pair into one
cell, where the bit distance decides.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palate.llm.components import components
from palate.llm.words import lower_words
from palate.session import materialize

LOW_BITS = 0x5555555555555555  # the lower bit of every segment


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle_words`` words joined by one space; a
    shorter text is one shingle, and a text without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = lower_words(text)
    if not words:
        return 0
    width = min(shingle_words, len(words))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(width)))), repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for some in np.split(hashes, range(1 << 14, len(hashes), 1 << 14)):
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """Columns ``key`` and fingerprint (a long with the 64 bits), one row per input row."""
    def hashed(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.record_batch([batch.column(0), pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())],
                                  names=[key, "fingerprint"])

    rows = docs.select(F.col(key), F.col(text).cast("binary"))
    return rows.mapInArrow(hashed, T.StructType([rows.schema[0], T.StructField("fingerprint", T.LongType())]))


def segment_counts(bits: Column) -> Column:
    """Set bits of every two-bit segment, written as 00, 01 or 11.

    In this form the Manhattan distance of two embeddings is the number of
    bits in which they differ.
    """
    low, high = F.lit(LOW_BITS), F.lit(~LOW_BITS)
    either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(low)
    both = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(high)
    return either.bitwiseOR(both)


def grid_masks(max_distance: int) -> list[int]:
    """Masks over embeddings: every choice of 3 out of ``max_distance + 3`` bands, as signed longs."""
    bands = np.array_split(np.arange(32), max_distance + 3)
    masks = [sum(3 << 2 * int(s) for s in band) for band in bands]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(masks, 3))]


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Columns a, b: pairs of the distinct longs in ``fingerprint`` within ``max_distance`` bits, a < b.

    A pair may repeat.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
                      for i, mask in enumerate(grid_masks(max_distance))])
    placed = (prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
              .select("fingerprint", F.inline(cells)))
    a, b = placed.alias("a"), placed.alias("b")
    x, y = F.col("a.fingerprint"), F.col("b.fingerprint")
    lower_bound = F.bit_count(segment_counts(x).bitwiseXOR(segment_counts(y)))
    return (a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell")) & (x < y)
                   & (lower_bound <= max_distance) & (F.bit_count(x.bitwiseXOR(y)) <= max_distance))
            .select(x.alias("a"), y.alias("b")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """Columns ``key``, fingerprint (16 hex digits), component_id; one row per input row.

    Texts link when their fingerprints differ in at most ``max_distance``
    bits; component_id is the smallest key that links lead to.  Null, empty
    and blank texts have fingerprint 0 and link like others.  Repeated rows
    stay.  Copies share a fingerprint and are searched for once, so a group
    of copies costs no more than one text.
    """
    prints = materialize(fingerprints(docs, key, text, shingle_words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    pairs = close_pairs(classes, max_distance)
    links = (pairs.join(classes.toDF("a", "left"), "a").join(classes.toDF("b", "right"), "b").select("left", "right"))
    groups = components(links, "left", "right")
    labelled = (classes.join(groups, classes["first"] == groups["node"], "left")
                .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return (prints.join(labelled, "fingerprint")
            .select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
