"""Nearest neighbours by multi-index hashing.

A rotation learned from a sample turns vectors into binary codes whose bit
distance follows the angle.  Codes are cut into substrings, each with an
index of its own.  If two codes differ in at most r bits, then some substring
differs in at most r / substrings bits (pigeonhole), so probing every index
with that smaller radius retrieves every code within r.  The retrieved
vectors are ranked by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBSTRING_BITS = 16


@dataclass
class Codes:
    """A learned rotation and the search radius that goes with it."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """Codes as one 16-bit substring per column; missing bits stay 0."""
        bits = (unit - self.centre) @ self.rotation > 0
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
        return np.packbits(padded, axis=1).view(np.uint16)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def learn(sample: np.ndarray, k: int, coverage: float, rounds: int = 40) -> Codes:
    """Rotate the principal axes so that signs lose the least, then choose the radius.

    The radius holds the bit distances of the share ``coverage`` of exact
    neighbours within the sample.  Neighbours among all rows are nearer than
    those in a sample, so the share found among all rows is no smaller.
    """
    vectors = unit(sample.astype(float))
    centre = vectors.mean(axis=0)
    shifted = vectors - centre
    axes = np.linalg.svd(shifted.T @ shifted)[0]
    turned = np.linalg.qr(np.random.default_rng(5).normal(size=axes.shape))[0]
    projected = shifted @ axes
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ turned > 0, 1.0, -1.0).T @ projected)
        turned = (u @ v).T
    codes = Codes(centre, axes @ turned, 0)
    coded, distances = codes.encode(vectors), []
    for row in range(0, len(vectors), max(1, len(vectors) // 500)):
        nearest = np.argsort(-(vectors @ vectors[row]))[:k + 1]
        distances.extend(np.bitwise_count(coded[nearest] ^ coded[row]).sum(axis=1)[nearest != row])
    codes.radius = int(np.quantile(distances, coverage, method="higher")) if distances else axes.shape[0]
    return codes


class Index:
    """One table per substring over the codes of a block of vectors."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from the query's in at most ``radius`` bits."""
        share, extra = divmod(radius, len(self.tables))
        found = np.zeros(len(self.codes), bool)
        for i, ((values, rows), part) in enumerate(zip(self.tables, query)):
            reach = share if i <= extra else share - 1
            found |= (np.bitwise_count(values ^ part) <= reach)[rows]
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ query).sum(axis=1) <= radius]


def search_block(queries: pd.DataFrame, block: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The ``k`` best of one block for each query, by exact cosine, ties to the smaller id."""
    out = []
    if len(queries) and len(block):
        ids, vectors = block["id"].to_numpy(), np.stack(block["vector"]).astype(float)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        index = Index(codes.encode(vectors / lengths[:, None]))
        asked = np.stack(queries["query"]).astype(float)
        for query_id, vector, code in zip(queries["query_id"], asked, codes.encode(unit(asked))):
            others, radius = int((ids != query_id).sum()), codes.radius
            while True:
                rows = index.within(code, radius)
                rows = rows[ids[rows] != query_id]
                if len(rows) >= min(k, others):
                    break
                radius += len(index.tables)
            # Summed row by row, so that equal vectors get equal scores in every block.
            scores = (vectors[rows] * vector).sum(axis=1) / (lengths[rows] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[rows], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "id": ids[rows][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and every component finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                       k: int = 5, sample_rows: int = 8192, coverage: float = 0.98, block_rows: int = 8192) -> DataFrame:
    """Columns query_id, rank, ``key``, score: each query's ``k`` nearest other rows by cosine.

    The rotation and radius are learned from about ``sample_rows`` rows; every row
    is indexed.  Rows and queries are dealt into blocks of about
    ``block_rows`` and each pair of blocks is searched by a task of its own.
    Vectors that are null, zero, of another length than most, or that hold
    null or non-finite components take no part.  Ties go to the smaller key.  Rows that repeat the
    query's key are not its neighbours.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    size = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"))
    most = size.orderBy(F.desc("n"), "size").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    rows = rows.where(F.size("vector") == most["size"])
    share = min(1.0, sample_rows / most["n"])
    chosen = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)
    sample = rows.where(chosen).select("vector").toPandas()["vector"]
    codes = learn(np.stack(sample if len(sample) else rows.select("vector").head()), k, coverage)
    blocks, asking = -(-most["n"] // block_rows), max(1, -(-most["asked"] // block_rows))

    def dealt(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(column)), F.lit(count)).cast("int").alias(column)

    def every(column: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(column)

    stored = rows.select("id", "vector", dealt("block", blocks), every("asking", asking))
    queries = rows.where("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("query"),
                                        dealt("asking", asking), every("block", blocks))
    found = (queries.groupBy("asking", "block").cogroup(stored.groupBy("asking", "block"))
             .applyInPandas(lambda q, b: search_block(q, b, codes, k), "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.select("query_id", rank.alias("rank"), F.col("id").alias(key), "score").where(F.col("rank") <= k))
