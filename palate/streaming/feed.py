"""Maintain the current reviews, and word counts, from a streamed feed.

The feed delivers rows in roughly ingestion order; a review may arrive
again (an exact re-delivery) or as an edited version with a later
``ingested_at``.  Late rows are ordinary rows: nothing is dropped for
lateness, so no watermark is used.

Spark's stateful aggregation keeps the latest version of every review, with
only the columns that a job asks for, and the streaming checkpoint keeps what was read.
Each micro-batch writes the rows that it updated to a partition of its own, which
a repeated batch replaces.  The latest row per key is then the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.functions.text import word_pieces
from palate.operators.reviews import REVIEW_COLUMNS, current_reviews
from palate.sources.tables import REVIEWS


def review_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The review feed read as a stream with its declared schema.

    ``path`` is a folder or glob of Parquet files, new files being new
    feed deliveries.  For a single file the folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(REVIEWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(REVIEWS).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(path.rpartition("/")[2]):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(rows: DataFrame, root: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/updates/batch={batch}")


def updates(aggregated: DataFrame, root: str) -> DataFrame:
    """All rows that the stream ever updated, with their ``batch``, once the available input is read.

    Progress and rows are kept together under ``root``: a run that stopped
    part-way resumes there, and another root starts from the beginning.
    """
    (aggregated.writeStream.outputMode("update").foreachBatch(lambda rows, batch: write_batch(rows, root, batch))
     .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start().awaitTermination())
    schema = aggregated.schema.add("batch", "long")
    return aggregated.sparkSession.read.schema(schema).parquet(f"{root}/updates")


def latest_reviews_stream(spark: SparkSession, source_path: str, root: str, columns: list[str] | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Current version of every review, after taking in what the feed has brought since the last run.

    ``columns`` (default: all) must hold review_id and ingested_at; the state
    and the written rows keep no others.
    """
    columns = columns or REVIEW_COLUMNS
    return current_reviews(updates(current_reviews(review_stream(spark, source_path, files_per_batch), columns), root), columns)


def word_count_stream(spark: SparkSession, source_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Word counts over every delivered row.

    A word's count is its total from the latest batch that updated it.
    """
    counts = (review_stream(spark, source_path, files_per_batch).select(F.explode(word_pieces("text")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return updates(counts, root).groupBy("word").agg(F.max_by("count", "batch").alias("count"))
