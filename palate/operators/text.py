"""Text cleaning as corpus jobs: tokens, vocabulary, spelling, stems.

Cleaning works on token tables ``(doc, pos, token)`` and on the distinct
vocabulary.  Per-word work (spelling correction, stemming) runs once per
distinct word and is joined back, so its cost grows with the vocabulary,
not with the number of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions.porter import stem_words as porter_stems
from palate.functions.text import (normalized_tokens, space_tokens, strip_punctuation as
                                   strip_punct_expr, word_pieces)
from palate.operators.listings import load_word_list
from palate.session import store


def tokenize(df: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """One row per white-space token: key, pos (0-based) and the token verbatim."""
    return df.select(key, F.posexplode(space_tokens(text)).alias("pos", "token"))


def normalize_tokens(df: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """Tokens reduced to lower-case ASCII letters, empties dropped, renumbered.

    Normalisation and renumbering happen inside each text's token array, so
    no window or shuffle is needed.
    """
    return df.select(key, F.posexplode(normalized_tokens(text)).alias("pos", "token"))


def normalized_text(df: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """One row per input row: its normalised tokens joined by single spaces."""
    return df.select(key, F.array_join(normalized_tokens(text), " ").alias("text"))


def remove_stop_words(df: DataFrame, stop_words: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """Normalised tokens of each text without stop words: key, pos, token.

    The short stop-word list is one array value, against which each text's
    tokens are filtered in place, so no token is shuffled.
    """
    stops = stop_words.agg(F.collect_set(F.lower(F.col("word")))).scalar()
    rows = df.select(key, normalized_tokens(text).alias("_tokens"), stops.alias("_stops"))
    return rows.select(key, F.posexplode(F.filter("_tokens", lambda t: ~F.array_contains("_stops", t))).alias("pos", "token"))


def vocabulary(df: DataFrame, text: str = "text") -> DataFrame:
    """Per normalised token: occurrences and number of texts (rows) containing it.

    Each text's tokens are sorted in place, so a token that differs from the
    one before it is the first of its kind there.  Tasks thus hold one count
    per token, not one per token and text.
    """
    texts = df.select(F.sort_array(normalized_tokens(text)).alias("w")).where(F.size("w") > 0)
    before = F.concat(F.array(F.lit("")), F.slice("w", F.lit(1), F.size("w") - 1))
    return (texts.select(F.inline(F.arrays_zip(F.col("w").alias("token"), before.alias("before")))).toDF("token", "before")
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("token") != F.col("before")).alias("reviews")))


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Case-sensitive counts of the pieces of a split at non-word characters."""
    return (lines.select(F.explode(word_pieces(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def strip_punctuation(lines: DataFrame, text: str = "value") -> DataFrame:
    """Remove characters that are not ASCII letters, digits, underscore or white space."""
    return lines.withColumn(text, strip_punct_expr(text))


def spell_model(training_text: DataFrame, word_list: DataFrame) -> DataFrame:
    """Word frequencies: training-text counts, or 1 for dictionary-only words."""
    training = (training_text.select(F.explode(normalized_tokens("value")).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    dictionary = load_word_list(word_list).where(F.col("word").rlike("^[a-z]+$"))
    return (training.join(dictionary, "word", "full_outer")
            .select("word", F.coalesce(F.col("n"), F.lit(1)).cast("long").alias("freq")))


def _deletion_keys(df: DataFrame, word: str) -> DataFrame:
    """The word itself (pos null) and each one-letter deletion (pos = index)."""
    n = F.length(F.col(word))
    deletions = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(F.concat(F.left(F.col(word), i), F.substring(F.col(word), i + 2, 1 << 30))
                           .alias("key"), i.alias("pos")))
    whole = F.array(F.struct(F.col(word).alias("key"), F.lit(None).cast("int").alias("pos")))
    return df.select("*", F.explode(F.concat(whole, deletions)).alias("_d")) \
        .select("*", F.col("_d.key").alias("key"), F.col("_d.pos").alias("dpos")).drop("_d")


def spell_candidates(distinct: DataFrame, model: DataFrame, min_len: int = 3, max_len: int = 30) -> DataFrame:
    """Known words one edit away from each distinct unknown token: token, word, freq.

    Known words and tokens outside [min_len, max_len] letters have none.
    Candidates are model words at edit distance exactly one (delete,
    insert, substitute, or swap two adjacent letters).  They are found by an
    equi-join on deletion keys: two words are one edit apart only if the
    word, or one of its one-letter deletions, equals the other word or one
    of its deletions; the deletion positions then tell which edit it was.
    A candidate may repeat.
    """
    unknown = (distinct.where(F.length("token").between(min_len, max_len))
               .join(model.select(F.col("word").alias("token")), "token", "left_anti"))
    tk = _deletion_keys(unknown, "token").withColumnRenamed("dpos", "tpos")
    mk = _deletion_keys(model, "word").withColumnRenamed("dpos", "mpos")
    t, w = F.col("token"), F.col("word")
    tp, mp = F.col("tpos"), F.col("mpos")
    one_edit = (
        (tp.isNull() & mp.isNotNull())            # a letter inserted into the token
        | (tp.isNotNull() & mp.isNull())          # a letter deleted from the token
        | (tp == mp)                              # one letter substituted
        | ((tp == mp + 1) & (F.substring(t, tp + 1, 1) == F.substring(w, mp + 1, 1)))
        | ((mp == tp + 1) & (F.substring(t, tp + 1, 1) == F.substring(w, mp + 1, 1)))
    )
    # The last two lines are adjacent swaps seen from either side: after the
    # equal deletions, the letters left at the swapped pair must cross-match.
    return tk.join(mk, "key").where(one_edit).select("token", "word", "freq")


def spell_corrections(tokens: DataFrame, model: DataFrame, min_len: int = 3,
                      max_len: int = 30) -> DataFrame:
    """Correction of each distinct token: token, corrected.

    Of its candidates (see :func:`spell_candidates`) a token takes the one
    with the highest frequency, then the lowest spelling; without any it stays.
    """
    distinct = store(tokens.select("token").distinct())
    model = store(model.select("word", "freq"))
    best = (spell_candidates(distinct, model, min_len, max_len)
            .groupBy("token").agg(F.min(F.struct((-F.col("freq")).alias("nf"), F.col("word").alias("w")))
                                  .alias("best")))
    return (distinct.join(best, "token", "left")
            .select("token", F.coalesce(F.col("best.w"), F.col("token")).alias("corrected")))


def stem_table(words: DataFrame, word: str = "word") -> DataFrame:
    """Porter stems of distinct words: word, stem."""
    return porter_stems(words.select(F.col(word).alias("word")).distinct())


def cleaning_map(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """token -> clean term (the stem of its spelling correction), per distinct token.

    The map is a fitted artifact read by every later step, so it is
    stored once in the shared folder.
    """
    corr = spell_corrections(tokens, model)
    stems = stem_table(corr.select(F.col("corrected").alias("word")))
    mapping = (corr.join(stems, corr["corrected"] == stems["word"], "left")
               .select("token", F.col("stem").alias("term")))
    return store(mapping)


def clean_tokens(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Replace every normalised token by its clean term, keeping key and pos."""
    mapping = cleaning_map(tokens, model)
    return tokens.join(mapping, "token").drop("token").withColumnRenamed("term", "token")


def reassemble(tokens: DataFrame, keys: DataFrame, key: str, out: str = "text") -> DataFrame:
    """One row per key of ``keys``: its tokens joined by spaces in pos order ('' if none)."""
    agg = F.expr("listagg(token, ' ') WITHIN GROUP (ORDER BY pos)")
    joined = tokens.groupBy(key).agg(agg.alias(out))
    return (keys.select(key).join(joined, key, "left")
            .select(key, F.coalesce(F.col(out), F.lit("")).alias(out)))
