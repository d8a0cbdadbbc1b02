"""CSV and text files at the edges of the jobs.

Free text can hold quotes, commas, carriage returns and newlines, so CSV is
written with every field quoted and quotes doubled.  Files are read in
parallel parts unless a field holds a line break.  Values are written verbatim: the writer's default of
trimming white space around values is switched off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> str:
    """Write a folder of CSV parts with a header; fails if the path exists by default.

    ``options`` are further options of Spark's CSV writer, such as ``compression``.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS, **options).csv(path)
    return path


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of a CSV holds a line break: its lines then have odd numbers of quotes."""
    return not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by :func:`write_csv` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS, multiLine=has_line_breaks(spark, path)).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV as text, then convert each column to its declared type."""
    raw = read_csv_text(spark, path, [f.name for f in schema])
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export whose columns may come in any order, found by their header names.

    All files of a folder must have the same header.  Empty fields are null.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS, enforceSchema=False, multiLine=has_line_breaks(spark, path)).csv(path)
    return raw.select(*[F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema])


def load_csv(spark: SparkSession, path: str, schema: T.StructType, table_path: str, quarantine_path: str) -> DataFrame:
    """Load a CSV export of which some records are damaged; returns the table of the good ones.

    A record is damaged if it has too few or too many fields, or a value
    that its column's type can't hold.  Damaged records go to
    ``quarantine_path`` as delivered (``record``), with what is wrong with
    them (``reason``).  Fields come in the order of ``schema`` under a header line; empty texts are null.
    The files are parsed once, into ``table_path``, where damaged records have a partition of their own.
    """
    names = [f.name for f in schema]
    raw = (spark.read.schema(T.StructType([*schema.fields, T.StructField("_record", T.StringType())]))
           .options(**CSV_READ_OPTIONS | {"mode": "PERMISSIVE"}, columnNameOfCorruptRecord="_record", timestampNTZFormat=TIMESTAMP_FORMAT,
                    timestampFormat=TIMESTAMP_FORMAT, multiLine=has_line_breaks(spark, path)).csv(path))
    raw.withColumn("_damaged", F.col("_record").isNotNull()).write.partitionBy("_damaged").parquet(table_path)
    parsed = spark.read.schema(T.StructType([*raw.schema.fields, T.StructField("_damaged", T.BooleanType())])).parquet(table_path)

    # Read a damaged record again as texts, with room for one field more.
    as_text = ", ".join(f"`{n}` string" for n in [*names, "_more"])
    fields = F.from_csv("_record", F.lit(as_text), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    unread = [F.when(F.col(f"f.{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for f in schema if f.dataType != T.StringType()]
    reason = (F.when(F.col("f._more").isNotNull(), F.lit("too many fields"))
              .when(F.size(F.filter(F.array(*unread), lambda n: n.isNotNull())) > 0, F.concat(F.lit("unreadable "), F.concat_ws(", ", *unread)))
              .otherwise(F.lit("too few fields")))
    parsed.where("_damaged").withColumn("f", fields).select(F.col("_record").alias("record"), reason.alias("reason")).write.parquet(quarantine_path)
    return parsed.where("NOT _damaged").select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name for f in schema])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text corpus, one row per line in column ``value``."""
    return spark.read.text(path)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word list kept as a text file, one entry per line, as column ``word``.

    Pass the result to ``palate.operators.listings.load_word_list`` to trim,
    lower-case and de-duplicate it.
    """
    return spark.read.text(path).withColumnRenamed("value", "word")


def write_lines(df: DataFrame, path: str, column: str = "value", single_file: bool = False,
                mode: str = "errorifexists") -> str:
    """Write one text line per row.

    ``single_file`` funnels only the final, already aggregated rows into one
    part file; all upstream work stays parallel.
    """
    out = df.select(column)
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).text(path)
    return path


def bracket_line(*cols) -> "F.Column":
    """'[a,b,c]' with nulls written as the text null and no escaping."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def pair_line(key: str, value: str) -> "F.Column":
    """'(key,value)' as the word-count output is written."""
    return F.concat(F.lit("("), F.col(key), F.lit(","), F.col(value).cast("string"), F.lit(")"))
