"""Sparse term vectors as long tables ``(doc, term, value)``.

There is no vector type: a document's vector is its rows.  This keeps every
step a join or aggregation that Spark can partition, spill and skew-split,
and it never materialises a dense row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions.hashing import bucket_of
from palate.functions.text import split_terms


def term_frequency(profiles: DataFrame, key: str, text: str = "reviews") -> DataFrame:
    """Occurrences of each space-separated term in each profile: key, term, tf."""
    return (profiles.select(key, F.explode(split_terms(text)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def hashed_term_frequency(tf: DataFrame, key: str, num_buckets: int = 1 << 20,
                          term: str = "term") -> DataFrame:
    """Fold terms into hashed buckets, adding the counts of colliding terms.

    The hash is computed once per distinct term and joined back.
    """
    buckets = (tf.select(term).distinct()
               .withColumn("bucket", bucket_of(F.col(term), num_buckets)))
    return (tf.join(buckets, term).groupBy(key, "bucket")
            .agg(F.sum("tf").cast("long").alias("tf")))


def document_count(docs: DataFrame):
    """m, the number of documents, as a scalar subquery column (no join needed)."""
    return docs.agg(F.count(F.lit(1))).scalar()


def fit_idf(tf: DataFrame, docs: DataFrame, key: str, min_df: int = 2,
            term: str = "term") -> DataFrame:
    """term, df, idf = ln((m+1)/(df+1)) when df >= min_df, else 0.

    ``docs`` lists every document, including empty ones, so m counts them.
    m enters as a scalar subquery, evaluated once and inlined as a value.
    """
    df = tf.groupBy(term).agg(F.count(F.lit(1)).alias("df"))
    m = document_count(docs)
    idf = F.when(F.col("df") >= min_df,
                 F.log((m + 1) / (F.col("df") + 1))).otherwise(F.lit(0.0))
    return df.select(term, F.col("df").cast("long").alias("df"), idf.alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame, key: str, term: str = "term") -> DataFrame:
    """key, term, weight = tf * idf, keeping only positive weights."""
    return (tf.join(idf.where(F.col("idf") > 0).select(term, "idf"), term)
            .select(key, term, (F.col("tf") * F.col("idf")).alias("weight")))


def l2_normalize(weights: DataFrame, key: str, value: str = "weight") -> DataFrame:
    """Divide each document's weights by its Euclidean norm."""
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm"))
    return (weights.join(norms, key).where(F.col("_norm") > 0)
            .withColumn(value, F.col(value) / F.col("_norm")).drop("_norm"))


def inverted_index(weights: DataFrame, key: str = "business_id", term: str = "term") -> DataFrame:
    """One posting list per term: (key, weight) structs sorted by key."""
    return (weights.groupBy(term)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(key), F.col("weight"))))
                 .alias("postings")))


def widest_terms(idf: DataFrame, n: int = 1000, term: str = "term") -> DataFrame:
    """The n terms with the highest document frequency, ties to the lowest term."""
    return idf.orderBy(F.col("df").desc(), F.col(term).asc()).limit(n).select(term)
