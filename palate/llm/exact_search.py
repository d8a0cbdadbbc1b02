"""Exact search for the greatest inner products, as a join over Voronoi cells.

One more component gives all vectors the same length; the greatest product
is then the nearest vector.  Pivots cut the space into cells.  What is known of a
cell (how far its vectors lie from the pivot, and the few nearest of them) bounds
how far away the results of any query can be, and so which vectors a group of queries needs.
Only these are copied to the group, where products are computed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palate.llm.integers import finite, matrix, most_common_size, scaled
from palate.session import materialize


@dataclass
class Space:
    """The pivots, and the length to which all vectors are extended."""

    length: float
    pivots: np.ndarray

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors to be found, with the component that gives them the common length."""
        missing = np.maximum(self.length ** 2 - (vectors * vectors).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(missing)])

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point its nearest pivot and the distance to it."""
        squares = (points * points).sum(axis=1)[:, None] - 2 * points @ self.pivots.T + (self.pivots * self.pivots).sum(axis=1)
        found = squares.argmin(axis=1)
        return found, np.sqrt(((points - self.pivots[found]) ** 2).sum(axis=1))


def asked(vectors: np.ndarray) -> np.ndarray:
    """Vectors to search with; their last component is 0, so that it adds nothing to a product."""
    return np.column_stack([vectors, np.zeros(len(vectors))])


def choose_pivots(sample: np.ndarray, length: float, count: int, rounds: int = 5) -> Space:
    """Pivots in the middle of groups of sampled vectors."""
    space = Space(length, np.zeros((1, sample.shape[1] + 1)))
    points = space.extended(sample)
    space.pivots = points[np.random.default_rng(7).permutation(len(points))[:count]]
    for _ in range(rounds):
        found, _ = space.cells(points)
        counts = np.bincount(found, minlength=len(space.pivots))
        sums = np.zeros_like(space.pivots)
        np.add.at(sums, found, points)
        space.pivots = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], space.pivots)
    return space


def place(rows: DataFrame, space: Space) -> DataFrame:
    """Add cell and distance of each vector, and those that it has as a query (null for others)."""
    def placed(batches):
        for batch in batches:
            vectors = matrix(batch.column(1)).astype(float)
            is_query = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            cell, distance = space.cells(space.extended(vectors))
            own_cell, own_distance = space.cells(asked(vectors))
            yield pa.record_batch([*batch.columns[:2], pa.array(cell.astype(np.int32)), pa.array(distance),
                                   pa.array(own_cell.astype(np.int32), mask=~is_query), pa.array(own_distance, mask=~is_query)],
                                  names=["id", "values", "cell", "distance", "asking", "reach"])

    return rows.mapInArrow(placed, "id long, values array<int>, cell int, distance double, asking int, reach double")


def needed_cells(space: Space, nearest: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Per cell of queries and cell of vectors the distances from the pivot within which vectors may be results.

    ``nearest`` has the ``k`` smallest distances of each cell, ``queries`` the
    greatest of each cell with queries.  A query lies within reach of its own pivot, so a
    vector is no farther from it than reach + the way between the pivots + the vector's distance; the
    ``k``-th smallest of these sums bounds how far results can be, and the
    triangle inequality does the rest.
    """
    between = np.sqrt(((space.pivots[:, None] - space.pivots) ** 2).sum(axis=2))
    slack = 1e-6 * (space.length + 1)  # far above rounding errors
    found = []
    for asking, reach in zip(queries["asking"], queries["reach"]):
        bounds = np.sort(reach + between[asking, nearest["cell"]] + nearest["distance"])
        radius = (bounds[k - 1] if len(bounds) >= k else np.inf) + reach + slack
        cells = np.unique(nearest["cell"])
        found.append(pd.DataFrame({"asking": asking, "cell": cells, "low": between[asking, cells] - radius, "high": between[asking, cells] + radius}))
    return pd.concat(found)


def query_groups(space: Space, queries: pd.DataFrame, size: int) -> pd.DataFrame:
    """Columns asking, team, parts: cells with few queries share a team of about ``size``, large ones are cut into parts."""
    axis = np.linalg.svd(space.pivots - space.pivots.mean(axis=0), full_matrices=False)[2][0]
    near = queries.iloc[np.argsort(space.pivots[queries["asking"]] @ axis, kind="stable")]
    team = (np.cumsum(near["n"]) - near["n"]) // size
    total = near["n"].groupby(team.to_numpy()).transform("sum") if len(near) else near["n"]
    return pd.DataFrame({"asking": near["asking"], "team": team, "parts": -(-total // size)}).astype("int32")


def best_products(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """The ``k`` greatest products of each query with the stored vectors, ties to the smaller id."""
    none = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    if not queries.num_rows or not stored.num_rows:
        return none
    stored = stored.sort_by("id")
    ids, query_ids = stored["id"].to_numpy(), queries["query_id"].to_numpy()
    left, right = matrix(queries["query"]).astype(float), matrix(stored["values"]).astype(float)
    if np.sqrt((left * left).sum(axis=1).max() * (right * right).sum(axis=1).max()) * len(ids) >= 2 ** 62:
        raise ValueError("vectors too long for exact products")
    found = []
    for start in range(0, len(left), 1024):
        some = slice(start, start + 1024)
        # One number orders by product, then by falling place; products of whole numbers are exact below 2^53.
        order = (left[some] @ right.T).astype(np.int64) * len(ids) + np.arange(len(ids) - 1, -1, -1)
        order[query_ids[some, None] == ids] = np.iinfo(np.int64).min
        best = np.partition(order, len(ids) - k, axis=1)[:, -k:] if len(ids) > k else order
        rows, columns = np.nonzero(best > np.iinfo(np.int64).min)
        score, place = np.divmod(best[rows, columns], len(ids))
        found.append(pa.table({"query_id": query_ids[some][rows], "id": ids[len(ids) - 1 - place], "score": score}))
    return pa.concat_tables(found)


def greatest_products(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256,
                      cell_rows: int = 4096, most_cells: int = 512, sample_rows: int = 8192, team_size: int = 4096) -> DataFrame:
    """Columns query_id, rank, ``key``, score: the ``k`` other rows with the greatest inner products, for each query.

    A component x counts as floor(``scale`` x x), so scores are whole and
    exact.  Vectors that are null, of another size than most, or that hold null or
    non-finite components take no part; zero vectors do.  Ties go to the smaller
    key.  Rows that repeat a query's key are not among its results; a key that
    is asked more than once counts once, with its smallest vector.  Other columns are ignored.

    There is a cell for every ``cell_rows`` rows, up to ``most_cells``; pivots come
    from about ``sample_rows`` rows, which affects the speed only.  Cells are cut
    into slices of about ``cell_rows``, and queries into teams of about
    ``team_size``; each pair of a slice and a team that needs it is one unit of work.
    """
    spark = vectors.sparkSession
    rows = vectors.where(finite(F.col(vector)) & F.col(key).isNotNull())
    size = most_common_size(rows, vector)
    result = f"query_id long, rank int, `{key}` long, score long"
    if not size:
        return spark.createDataFrame([], result)
    rows = materialize(rows.where(F.size(vector) == size).select(F.col(key).cast("long").alias("id"), scaled(F.col(vector), scale).alias("values"),
                                                                 F.coalesce(is_query, F.lit(False)).alias("asks")))
    square = F.aggregate("values", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    n, longest = rows.agg(F.count("*"), F.max(square)).first()
    chosen = rows.orderBy(F.xxhash64("id", F.lit("pivot"))).limit(sample_rows).select("values").toPandas()["values"]
    space = choose_pivots(np.stack(chosen).astype(float), float(np.sqrt(longest)), min(most_cells, -(-n // cell_rows)))

    placed = materialize(place(rows, space))
    within = Window.partitionBy("cell").orderBy("distance")
    nearest = placed.select("cell", "distance", F.row_number().over(within).alias("nth")).where(F.col("nth") <= k + 1).toPandas()
    queries = (placed.where("asking is not null").groupBy("id").agg(F.min(F.struct("values", "asking", "reach")).alias("q")).select("id", "q.*"))
    asking = queries.groupBy("asking").agg(F.count("*").alias("n"), F.max("reach").alias("reach")).toPandas()
    if asking.empty:
        return spark.createDataFrame([], result)
    teams = query_groups(space, asking, team_size)
    needed = (needed_cells(space, nearest, asking, k + 1).merge(teams, on="asking").groupby(["team", "parts", "cell"], as_index=False)
              .agg({"low": "min", "high": "max"}))

    # Both tables have at most one row for each pair of cells.
    needed = F.broadcast(spark.createDataFrame(needed, "team int, parts int, cell int, low double, high double"))
    slices = placed.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("slices"))
    team_of = F.broadcast(spark.createDataFrame(teams, "asking int, team int, parts int"))

    def dealt(column: str, count: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(column)), F.col(count)).cast("int").alias(column)

    def every(column: str, count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(column)

    unit = ["team", "part", "cell", "slice"]
    stored = (placed.select("id", "values", "cell", "distance").join(F.broadcast(slices), "cell").join(needed, "cell")
              .where(F.col("distance").between(F.col("low"), F.col("high")))
              .select("id", "values", "team", "cell", dealt("slice", "slices"), every("part", "parts")))
    sent = (queries.join(team_of, "asking").select("id", "values", "team", dealt("part", "parts"))
            .join(needed.select("team", "cell"), "team").join(F.broadcast(slices), "cell")
            .select(F.col("id").alias("query_id"), F.col("values").alias("query"), every("slice", "slices"), *[F.col(c).alias(c) for c in ("team", "part", "cell")]))
    found = (sent.groupBy(*unit).cogroup(stored.groupBy(*unit))
             .applyInArrow(lambda q, s: best_products(q, s, k), "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias(key), "score").where(F.col("rank") <= k)
