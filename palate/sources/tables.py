"""Declared schemas of the input tables and typed scans over them.

Each table is read with its declared schema instead of an inferred one, so
a changed or missing column fails at analysis time rather than producing
silently different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.TimestampNTZType()),
    T.StructField("friends", T.StringType()),
    T.StructField("fans", T.IntegerType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("elite", T.StringType()),
])

WORD_LIST = T.StructType([T.StructField("word", T.StringType())])

TRAINING_TEXT = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "users": USERS,
    "word_list": WORD_LIST,
    "training_text": TRAINING_TEXT,
    "stop_words": STOP_WORDS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
