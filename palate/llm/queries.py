"""The operators of this package applied to the tables of one folder.

Each function takes a session and a folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet, works on the whole table
and returns one row per item unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.divergence import audit_sources
from palate.llm.exact_search import greatest_products
from palate.llm.hidden_markov import score_texts
from palate.llm.labelled import fold
from palate.llm.lookup_clusters import cluster_vectors
from palate.llm.main_text import extract_main_text
from palate.llm.mixing import plan_mix, times_taken, with_plan
from palate.llm.neighbours import nearest_neighbours
from palate.llm.packing import pack_texts
from palate.llm.quality import train_quality
from palate.llm.simhash import near_duplicates
from palate.llm.sketches import compare_with_next
from palate.llm.tokens import count_tokens, default_model
from palate.llm.toxicity import train_toxicity
from palate.llm.words import word_count
from palate.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(_table(spark, folder, "documents"), default_model(), limit=4096)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = materialize(_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (with_plan(docs, F.col("source"), plan_mix(docs))
            .select("doc_id", "size", "source_size", "target", (times_taken() * F.col("size")).alias("taken")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs, held_out = _table(spark, folder, "documents"), F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = train_toxicity(docs, _table(spark, folder, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of all documents with the least padding; lengths in tokens plus one end."""
    return pack_texts(_table(spark, folder, "documents"), default_model())


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector; one row per query and rank."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from three quarters of the labels."""
    docs, held_out = _table(spark, folder, "documents"), F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train_quality(docs, _table(spark, folder, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch of each document, compared with an edited copy and with the next document."""
    return compare_with_next(_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a language model of six sevenths of them."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    docs = _table(spark, folder, "documents")
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source differs from the others of its language, and the terms that set it apart."""
    return audit_sources(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for each vector of 64 components."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five other vectors with the greatest inner products for every fiftieth vector."""
    return greatest_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
