"""Cluster vectors around centroids by scalar lookup tables.

Components are whole numbers, of which few different ones occur.  For each
dimension a table holds the squared difference between every occurring value
and every centroid; a vector's distances are then sums of table rows, and no
difference is squared twice.  All sums are of integers, so results don't depend
on how the vectors are spread over tasks.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palate.llm.integers import finite, matrix, scaled
from palate.session import materialize


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the number of its nearest centroid, the smaller one in a tie, and the squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T):
        occurring, places = np.unique(values, return_inverse=True)
        table = (occurring[:, None] - centres) ** 2
        distances += table[places]
    clusters = distances.argmin(axis=1)
    return clusters, distances[np.arange(len(vectors)), clusters]


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the smallest hashes."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([row["values"] for row in vectors.orderBy(place, "values").limit(count).collect()], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of its vectors, rounded down; those without vectors stay.

    A task sends one row of sums per cluster and dimension, whatever it reads.
    """
    clusters, size = centroids.shape

    def summed(batches):
        sums = np.zeros((clusters, size + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            rows = matrix(batch.column(0))
            found, _ = nearest(rows, centroids)
            np.add.at(sums, found, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        cluster, dimension = np.indices(sums.shape, np.int32)
        yield pa.record_batch([*map(pa.array, (cluster.ravel(), dimension.ravel(), sums.ravel()))], names=["cluster", "dimension", "total"])

    totals = np.zeros((clusters, size + 1), np.int64)
    for row in (vectors.select("values").mapInArrow(summed, "cluster int, dimension int, total long")
                .groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect()):
        totals[row.cluster, row.dimension] = row.total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, clusters: int = 16,
                    rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Columns ``key``, cluster, distance, cluster_inertia, inertia, centroid_sha256: one row per vector of ``size`` components.

    A component x counts as floor(``scale`` x x).  Vectors that are null, of
    another size, or that hold null or non-finite components are left out.
    Repeated rows are vectors of their own; with fewer vectors than
    ``clusters`` each starts one.  Other columns are ignored.  Distances are squared, inertia is
    their sum over the cluster or over all, and centroid_sha256 is the hash
    of the cluster's final centroid as numbers joined by commas.
    """
    usable = finite(F.col(vector)) & (F.size(vector) == size)
    rows = materialize(vectors.where(usable).select(F.col(key).alias("id"), scaled(F.col(vector), scale).alias("values")))
    centroids = first_centroids(rows, clusters, seed).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, centroids)

    def assigned(batches):
        for batch in batches:
            found, distances = nearest(matrix(batch.column(1)), centroids)
            yield pa.record_batch([batch.column(0), pa.array(found.astype(np.int32)), pa.array(distances)], names=[key, "cluster", "distance"])

    schema = T.StructType([T.StructField(key, rows.schema["id"].dataType), *T.StructType.fromDDL("cluster int, distance long")])
    found = materialize(rows.mapInArrow(assigned, schema))
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = [(i, inertia.get(i, 0), sum(inertia.values()), sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(centroids.tolist())]
    about = rows.sparkSession.createDataFrame(summary, "_cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), F.col("cluster") == F.col("_cluster")).drop("_cluster")
