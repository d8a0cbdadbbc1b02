"""Cleaning of review and profile texts: normalise, spell-correct, stem.

The spelling model is fitted once from the training prose and the word
list.  Tokens are mapped to clean terms through a per-distinct-token table,
so spelling and stemming cost grows with the vocabulary only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.operators.profiles import concat_texts
from palate.functions.text import normalized_tokens
from palate.operators.text import clean_tokens, reassemble
from palate.session import materialize


def clean_review_texts(reviews: DataFrame, model: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per input review: key and its clean text ('' when it has no tokens).

    The normalised token arrays are materialised once: they feed both the
    vocabulary of the token map and the per-token mapping, and are smaller
    than the raw texts.
    """
    arrays = materialize(reviews.select(key, normalized_tokens("text").alias("_toks")))
    tokens = arrays.select(key, F.posexplode("_toks").alias("pos", "token"))
    return reassemble(clean_tokens(tokens, model), arrays.select(key), key)


def clean_profile_parts(reviews: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Profiles in parts, one per review: review_id, key and clean text ('' when it has no tokens)."""
    rows = reviews.select(F.struct("review_id", key).alias("part"), "text")
    return clean_review_texts(rows, model, "part").select("part.*", "text")


def clean_profiles(reviews: DataFrame, model: DataFrame, key: str, out: str = "reviews") -> DataFrame:
    """One clean profile text per ``key`` of the reviews (review_id, key, text).

    Reviews are cleaned one by one and then joined in review_id order, which
    equals cleaning the joined profile text, but keeps each group of the
    first assembly to one review.
    """
    return concat_texts(clean_profile_parts(reviews, model, key), key, text="text", out=out)
