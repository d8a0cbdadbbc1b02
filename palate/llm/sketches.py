"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the k smallest hashes of a text's distinct shingles.  Sketches
of parts merge into the sketch of the whole, and two sketches estimate how
alike the texts are, how much of one lies in the other, and how many
distinct shingles each has.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPACE = 1 << 63  # hashes lie below this, so they are positive longs


def sketch(text: str | None, k: int = 128, shingle_words: int = 5) -> np.ndarray:
    """The ``k`` smallest distinct hashes of a text's shingles, ascending.

    Words are runs of characters other than ASCII white space, in lower case
    for A-Z.  A text with fewer words is one shingle; one without words has an empty sketch.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(7)), np.uint64, len(words))
    width = min(shingle_words, len(words))
    if not width:
        return np.zeros(0, np.int64)
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):  # word hashes in order, mixed after each so that order counts
        mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed >>= np.uint64(1)
    if len(mixed) > 8 * k:  # most of a long text can't be among the smallest
        few = mixed[mixed <= np.partition(mixed, 4 * k)[4 * k]]
        mixed = few if len(np.unique(few)) >= k else mixed
    return np.unique(mixed)[:k].astype(np.int64)


def merge(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * SPACE / float(a[-1])


def resemblance(a: np.ndarray, b: np.ndarray, k: int) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two empty texts."""
    both = merge(a, b, k)
    return float(np.isin(both, np.intersect1d(a, b)).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, k: int) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if the first is empty."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, common / distinct_shingles(a, k)) if len(a) else 1.0


def sketch_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 128, shingle_words: int = 5) -> DataFrame:
    """Columns ``key``, sketch (array of longs); one row per input row, null texts as empty ones."""
    def sketched(batches):
        for batch in batches:
            rows = [sketch(t, k, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], names=[key, "sketch"])

    rows = docs.select(key, text)
    return rows.mapInArrow(sketched, T.StructType([rows.schema[0], T.StructField("sketch", T.ArrayType(T.LongType()))]))


def merge_sketches(sketches: DataFrame, group: str, k: int = 128) -> DataFrame:
    """One sketch per group from the sketches of its parts.

    Only the smallest hashes of a group are needed, so each task drops the
    others before the shuffle.  Groups whose parts are all empty get an empty sketch.
    """
    smallest = Window.partitionBy(group).orderBy(F.col("hash").asc_nulls_last())
    return (sketches.select(group, F.explode_outer("sketch").alias("hash")).distinct()
            .withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k)
            .groupBy(group).agg(F.array_sort(F.collect_list("hash")).alias("sketch")))


def in_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents in descending key order inside each task, each run ended by the document that follows it.

    Columns run, ``key``, text, follows.  Some keys bound the runs; the document at a
    bound is sent to its own run and, with follows = true, to the end of the run before it in that order.
    The last run is ended by the first document.  Null keys come last.
    """
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / runs for i in range(1, runs)] or [0.5]
    found = docs.agg(F.percentile_approx(key, shares, 10_000), F.max(key)).first()
    bounds = sorted({*(found[0] or []), *([found[1]] if found[1] is not None else [])})
    # Run i holds keys above bounds[i - 1] up to bounds[i]; its greatest key is bounds[i].
    limits = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<long>")
    run = F.coalesce(F.size(F.filter(limits, lambda bound: bound < F.col(key))), F.lit(0))
    after = F.when(F.array_contains(limits, F.col(key)), (run + 1) % max(len(bounds), 1))
    places = F.array(F.struct(run.alias("run"), F.lit(False).alias("follows")), F.struct(after.alias("run"), F.lit(True).alias("follows")))
    return (docs.select(key, F.coalesce(text, F.lit("")).alias("text"), F.inline(places)).where("run is not null")
            .repartitionById(max(len(bounds), 1), F.col("run").cast("int"))
            .sortWithinPartitions("run", "follows", F.col(key).desc_nulls_last(), "text"))


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 128, shingle_words: int = 5) -> DataFrame:
    """Sketch each text, an edited copy of it, and compare both with the next document's.

    Documents follow each other by descending key, the first after the last.
    The edited copy replaces the last third of a text's characters by as many
    from the start of the next.  One row per input row: ``key``, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Null texts count as empty; equal keys follow each other by text.
    """
    ordered = in_order(docs, key, text)
    schema = T.StructType([ordered.schema[key], *T.StructType.fromDDL(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")])

    def written(hashes: np.ndarray) -> str:
        return b64encode(hashes.astype("<i8").tobytes()).decode()

    def compared(row, following) -> tuple:
        (name, body, own), (_, next_body, next_own) = row, following
        changed = len(body) // 3
        edited = body[:len(body) - changed] + next_body[:changed]
        other = sketch(edited, k, shingle_words)
        return (name, len(body), sha256(edited.encode("utf-8", "replace")).hexdigest(), written(own), written(other),
                resemblance(own, other, k), resemblance(own, next_own, k))

    def results(batches) -> Iterator[pa.RecordBatch]:
        first = previous = None
        ended = False

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(schema)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, arrow)], names=schema.names)

        for batch in batches:
            out = []
            for name, body, follows in zip(*(batch.column(c).to_pylist() for c in (key, "text", "follows"))):
                if ended and follows:
                    continue  # repeats of the bounding key
                row = (name, body, sketch(body, k, shingle_words))
                if previous:
                    out.append(compared(previous, row))
                first, previous, ended = first or row, row, follows
            yield packed(out)
        if previous and not ended:  # no key at all: the first document follows the last
            yield packed([compared(previous, first)])

    arrow = [to_arrow_type(field.dataType) for field in schema]
    return ordered.select(key, "text", "follows").mapInArrow(results, schema)
