"""Turn raw documents into training batches, stage by stage.

Each stage takes (spark, docs, folder) and returns a table that is written
as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.  Extra columns pass through; null texts
count as empty; an empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.labelled import fold
from palate.llm.mixing import plan_mix, times_taken, with_plan
from palate.llm.packing import pack_texts
from palate.llm.quality import train_quality
from palate.llm.simhash import near_duplicates
from palate.llm.tokens import default_model
from palate.llm.toxicity import train_toxicity
from palate.llm.words import word_count
from palate.session import fresh_dir, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier scores below a half."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.where(train_toxicity(docs, labels, fold("doc_id", 5) != 0).score("text") < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are of good quality with a probability of 0.7 or more."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.where(train_quality(docs, labels, fold("doc_id", 4) != 2).score("text") >= 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.

    Rows are told apart by numbers of their own, so different texts that
    share a doc_id, or have none, all stay.  The numbers are written first,
    since they could change if they were computed again.
    """
    path = fresh_dir(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.struct("doc.doc_id", "row").alias("id"), "doc.text"), "id", shingle_words=3, max_distance=3)
    others = groups.where("id != component_id").select("id.row")
    return rows.join(others, "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix takes it: not at all, once or twice."""
    plan = plan_mix(materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))))
    rows = docs.select(F.struct("*").alias("doc"))
    return (with_plan(rows, F.col("doc.source"), plan)
            .withColumn("times", times_taken("doc.doc_id")).where("times > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*"))


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A place in a training batch for every document; lengths in tokens plus one end."""
    return pack_texts(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; their tables stay in the shared folder for inspection."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
