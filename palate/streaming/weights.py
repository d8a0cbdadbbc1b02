"""Keep the recommender's term weights up to date as reviews arrive or are edited.

A profile's weights follow from how often each token occurs in its reviews.
These counts are kept as signed differences: what a new version of a review
adds, less what the version before it added.  A run looks only at reviews
that arrived since the last one, and no other text is read or cut into tokens again.
Document frequencies and weights are sums over the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.functions.text import is_positive_rating, normalized_tokens
from palate.operators.listings import open_restaurants
from palate.operators.reviews import current_reviews
from palate.operators.text import cleaning_map
from palate.plans.recommend import Side, clean_term_counts, side_weights
from palate.session import materialize, store
from palate.streaming.feed import review_stream, updates

COLUMNS = ["review_id", "user_id", "business_id", "stars", "text", "ingested_at"]
DIFFERENCES = "side string, id string, token string, n long"


def contributions(current: DataFrame, sign: int) -> DataFrame:
    """What reviews add to the profiles of their authors (if positive) and businesses: side, id, token, n.

    There is a row for each occurrence; the empty token counts reviews.
    """
    sides = F.array(F.struct(F.lit("user").alias("side"), F.when(is_positive_rating("stars"), F.col("user_id")).alias("id")),
                    F.struct(F.lit("business").alias("side"), F.col("business_id").alias("id")))
    words = F.concat(F.array(F.lit("")), normalized_tokens("text"))
    return (current.select(words.alias("words"), F.inline(sides)).where(F.col("id").isNotNull())
            .select("side", "id", F.explode("words").alias("token"), F.lit(sign).cast("long").alias("n")))


def add_differences(versions: DataFrame, root: str) -> DataFrame:
    """Take in the batches of ``versions`` that no difference covers yet; returns all differences.

    They are written under the last batch that they cover, so a repeated run replaces what it left unfinished.
    """
    spark, path = versions.sparkSession, f"{root}/differences"
    spark.createDataFrame([], DIFFERENCES + ", upto long").write.mode("append").partitionBy("upto").parquet(path)
    stored = spark.read.schema(DIFFERENCES + ", upto long").parquet(path)
    done, newest = stored.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0], versions.agg(F.max("batch")).first()[0]
    if newest is None or newest <= done:
        return stored
    if done < 0:  # all reviews are new
        changes = contributions(current_reviews(versions, COLUMNS), 1)
    else:
        touched = versions.where(F.col("batch") > done).select("review_id").distinct()
        of_touched = materialize(versions.join(touched, "review_id", "left_semi"))
        after, before = current_reviews(of_touched, COLUMNS), current_reviews(of_touched.where(F.col("batch") <= done), COLUMNS)
        changes = contributions(after, 1).unionByName(contributions(before, -1))
    (changes.groupBy("side", "id", "token").agg(F.sum("n").alias("n"))
     .where("n != 0").write.mode("overwrite").parquet(f"{path}/upto={newest}"))
    return spark.read.schema(stored.schema).parquet(path)


def token_differences(spark: SparkSession, source_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in the reviews that arrived since the last run; returns all differences."""
    return add_differences(updates(current_reviews(review_stream(spark, source_path, files_per_batch), COLUMNS), root), root)


def profile_weights_stream(spark: SparkSession, source_path: str, root: str, businesses: DataFrame, model: DataFrame, lo: int = 3,
                           min_reviews: int = 3, files_per_batch: int | None = None) -> DataFrame:
    """Columns side, id, term, weight: the TF-IDF weights of all profiles once the new reviews are taken in.

    Profiles are those of users with at least ``lo`` positive reviews and of
    open restaurants with at least ``min_reviews`` reviews.
    """
    counts = token_differences(spark, source_path, root, files_per_batch)
    sizes = store(counts.where("token = ''").groupBy("side", "id").agg(F.sum("n").alias("n")))
    users = store(sizes.where((F.col("side") == "user") & (F.col("n") >= lo)).select(F.col("id").alias("user_id")))
    places = store(sizes.where((F.col("side") == "business") & (F.col("n") >= min_reviews)).select(F.col("id").alias("business_id"))
                   .join(open_restaurants(businesses), "business_id", "left_semi"))
    words = counts.where("token != ''")
    kept = [(key, docs, words.where(F.col("side") == side).select(F.col("id").alias(key), "token", "n").join(docs, key, "left_semi"))
            for side, key, docs in (("user", "user_id", users), ("business", "business_id", places))]
    mapping = cleaning_map(kept[0][2].select("token").union(kept[1][2].select("token")), model)
    # Terms of which edits took back every occurrence add up to 0.
    user, business = side_weights(*[Side(key, docs, store(clean_term_counts(tokens, mapping, key).where("tf > 0"))) for key, docs, tokens in kept])
    return (user.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "term", "weight")
            .unionByName(business.select(F.lit("business").alias("side"), F.col("business_id").alias("id"), "term", "weight")))
