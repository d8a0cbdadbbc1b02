"""Named queries over a folder of input tables.

Every function takes ``(spark, root)``, where ``root`` holds the input
tables as ``{name}.parquet``, and returns a DataFrame.  Functions whose
job is to produce files (CSV, text lines, typed tables) write them into a
fresh folder under the shared checkpoint folder and return what they wrote,
read back.  Parameters default to the production thresholds: users with
exactly 100 positive reviews, ten of them, and restaurants with at least
1000 reviews.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.functions.text import is_positive_rating, is_valid_rating, normalized_tokens, parse_number
from palate.operators.approximate import sampled_similar_pairs
from palate.operators.latent import latent_topics
from palate.operators import (behaviour, context, digests, factors, listings, nearest, periods, phrases, places as seats, profiles, ratings,
                              reviews as rv, sampling, shifts, similarity, text, vectors)
from palate.plans import evaluate, jobs
from palate.plans.cleaning import clean_review_texts
from palate.plans.recommend import (Side, build_sides, clean_term_counts, popular_business_ids,
                                    nearest_businesses, recommend as recommend_plan, recommender_sides, side_weights,
                                    token_counts, user_business_scores)
from palate.session import fresh_dir, materialize, store
from palate.sources.files import (bracket_line, pair_line, read_csv_typed, read_lines, write_csv,
                                  write_lines)
from palate.sources.tables import REVIEWS, Tables
from palate.streaming.feed import latest_reviews_stream, word_count_stream
from palate.streaming.merge import merge_in_batches
from palate.streaming.weights import profile_weights_stream

SEED = 7


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _current(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return rv.current_reviews(Tables(spark, root).reviews, columns)


# ---------------------------------------------------------------- selection

def positive_reviews(spark, root):
    """Current reviews rated strictly above three stars, stars parsed."""
    cur = _current(spark, root, ["review_id", "user_id", "business_id", "stars", "text"])
    return rv.positive_reviews(cur).select("review_id", "user_id", "business_id", "stars", "text")


def open_restaurants(spark, root):
    """Open businesses whose categories name restaurants."""
    return listings.open_restaurants(Tables(spark, root).businesses)


def user_positive_counts(spark, root):
    """Positive current reviews per user."""
    return profiles.user_positive_counts(_current(spark, root, ["review_id", "user_id", "stars"]))


def business_review_counts(spark, root):
    """Current reviews of any rating per business."""
    return rv.count_by(_current(spark, root, ["review_id", "business_id"]), "business_id")


def users_with_exact_count(spark, root, lo=100, hi=100):
    """Users whose positive review count lies in [lo, hi]."""
    return profiles.users_in_range(user_positive_counts(spark, root), lo, hi)


def businesses_with_min_count(spark, root, min_reviews=1000):
    """Open restaurants with at least ``min_reviews`` current reviews."""
    return profiles.businesses_with_min_count(open_restaurants(spark, root),
                                              business_review_counts(spark, root), min_reviews)


def reviews_of_cohort(spark, root, lo=100, hi=100):
    """Positive reviews of users in the positive-count range."""
    cur = _current(spark, root, ["review_id", "user_id", "stars", "text"])
    users = profiles.users_in_range(profiles.user_positive_counts(cur), lo, hi)
    return profiles.reviews_of(rv.positive_reviews(cur), users, "user_id") \
        .select("review_id", "user_id", "text")


def reviews_of_open_restaurants(spark, root):
    """Current reviews of open restaurants, stars as delivered."""
    cur = _current(spark, root, ["review_id", "business_id", "stars", "text"])
    return profiles.reviews_of(cur, open_restaurants(spark, root), "business_id") \
        .select("review_id", "business_id", "stars", "text")


def reviews_of_popular_businesses(spark, root, min_reviews=1000):
    """Current reviews of open restaurants with at least ``min_reviews`` reviews."""
    cur = _current(spark, root, ["review_id", "business_id", "text"])
    return profiles.popular_restaurant_reviews(Tables(spark, root).businesses, cur, min_reviews)


def concat_reviews(spark, root):
    """All current review texts per business, joined in review_id order."""
    cur = _current(spark, root, ["review_id", "business_id", "text"])
    return profiles.concat_texts(cur.where(F.col("business_id").isNotNull()), "business_id")


def cohort_sample(spark, root, n=10, seed=SEED, lo=100, hi=100):
    """A repeatable choice of n users from the qualifying users."""
    return sampling.choose_n(users_with_exact_count(spark, root, lo, hi).select("user_id"),
                             "user_id", n, seed)


# ------------------------------------------------------------------ ingest

def _ingest_reviews(spark, root):
    out = fresh_dir(spark, "ingest_reviews")
    table, quarantine = jobs.ingest_reviews_job(spark, _path(root, "reviews"), f"{out}/reviews",
                                                f"{out}/quarantine")
    return spark.read.parquet(table), spark.read.parquet(quarantine)


def ingest_reviews(spark, root):
    """Typed table of valid current reviews (rejects go to a quarantine folder)."""
    return _ingest_reviews(spark, root)[0]


def review_rejects(spark, root):
    """Current review rows failing validation, with the first failed rule."""
    return _ingest_reviews(spark, root)[1]


def dedupe_reviews(spark, root):
    """The feed without exact re-deliveries; edited versions are kept."""
    return rv.dedupe_exact(Tables(spark, root).reviews)


def ingest_businesses(spark, root):
    """One typed row per business with category labels split out."""
    out = fresh_dir(spark, "ingest_businesses")
    return spark.read.parquet(jobs.ingest_businesses_job(spark, _path(root, "businesses"), out))


def ingest_users(spark, root):
    """Users with friend ids and elite years parsed into lists."""
    out = fresh_dir(spark, "ingest_users")
    return spark.read.parquet(jobs.ingest_users_job(spark, _path(root, "users"), out))


def load_word_list(spark, root):
    """Dictionary words, trimmed, lower-cased and distinct."""
    return listings.load_word_list(Tables(spark, root).word_list)


def sql_top_users(spark, root, k=10):
    """The ten most active users, asked in SQL over a view of the listing."""
    return listings.top_users_sql(Tables(spark, root).users, "user_listing", k)


def top_users(spark, root, k=10):
    """The ten most active users, written as CSV and read back."""
    out = fresh_dir(spark, "top_users")
    jobs.top_users_job(spark, _path(root, "users"), out, k)
    return read_csv_typed(spark, out, jobs.TOP_USERS_SCHEMA)


# ---------------------------------------------------------------- profiles

def user_profiles(spark, root, lo=100, hi=100, n=10, seed=SEED):
    """Profiles of a cohort of users, written as CSV and read back."""
    out = fresh_dir(spark, "user_profiles")
    jobs.user_profiles_job(spark, _path(root, "reviews"), out, lo, hi, n, seed)
    return jobs.read_profiles_csv(spark, out, "user_id")


def business_profiles(spark, root, min_reviews=1000):
    """Profiles of popular open restaurants, written as CSV and read back."""
    out = fresh_dir(spark, "business_profiles")
    jobs.business_profiles_job(spark, _path(root, "businesses"), _path(root, "reviews"), out,
                               min_reviews)
    return jobs.read_profiles_csv(spark, out, "business_id")


def business_profiles_sampled(spark, root, min_reviews=1000, fraction=0.1, seed=SEED):
    """Business profiles from a with-replacement sample of their reviews.

    Each review appears a Poisson(fraction) number of times; the copies are
    joined in (review_id, copy) order.
    """
    cur = _current(spark, root, ["review_id", "business_id", "text"])
    revs = profiles.popular_restaurant_reviews(Tables(spark, root).businesses, cur, min_reviews)
    sampled = sampling.sample_with_replacement(revs, ["review_id"], fraction, seed)
    agg = F.expr("listagg(nullif(text, ''), ' ') WITHIN GROUP (ORDER BY review_id, copy)")
    return sampled.groupBy("business_id").agg(F.coalesce(agg, F.lit("")).alias("reviews"))


def _model(spark, root):
    t = Tables(spark, root)
    return text.spell_model(t.training_text, t.word_list)


def clean_business_profiles(spark, root, min_reviews=1000):
    """Cleaned business profiles, written as CSV and read back."""
    t = Tables(spark, root)
    cur = _current(spark, root, ["review_id", "business_id", "text"])
    revs = profiles.popular_restaurant_reviews(t.businesses, cur, min_reviews)
    out = fresh_dir(spark, "clean_business_profiles")
    jobs.clean_profiles_job(spark, revs, "business_id", _path(root, "training_text"),
                            _path(root, "word_list"), out)
    return jobs.read_profiles_csv(spark, out, "business_id")


def clean_user_profiles(spark, root, lo=100, hi=100):
    """Cleaned profiles of every qualifying user, written as CSV and read back."""
    cur = _current(spark, root, ["review_id", "user_id", "stars", "text"])
    revs = profiles.cohort_reviews(cur, lo, hi, None)
    out = fresh_dir(spark, "clean_user_profiles")
    jobs.clean_profiles_job(spark, revs, "user_id", _path(root, "training_text"),
                            _path(root, "word_list"), out)
    return jobs.read_profiles_csv(spark, out, "user_id")


# --------------------------------------------------------------- recommend

def _recommend(spark, root, **params):
    t = Tables(spark, root)
    cur = _current(spark, root, ["review_id", "user_id", "business_id", "stars", "text"])
    return recommend_plan(cur, t.businesses, t.users, t.training_text,
                          t.word_list, **params)


def _recommend_from_files(spark, root, out, lo=100, hi=100, n=10, seed=SEED, min_reviews=1000):
    """The file pipeline: cleaned profile CSVs per side, a row per review, then matching from those files."""
    t = Tables(spark, root)
    cur = materialize(_current(spark, root, ["review_id", "user_id", "business_id", "stars", "text"]))
    train, words = _path(root, "training_text"), _path(root, "word_list")
    # Ids are stored, so that the many reviews of one restaurant needn't meet in one task.
    users = store(profiles.cohort_users(cur, lo, hi, n, seed))
    jobs.clean_profiles_job(spark, profiles.reviews_of(rv.positive_reviews(cur), users, "user_id"), "user_id", train, words,
                            f"{out}/clean_users", in_parts=True)
    popular = store(popular_business_ids(t.businesses, cur, min_reviews))
    jobs.clean_profiles_job(spark, profiles.reviews_of(cur, popular, "business_id"), "business_id",
                            train, words, f"{out}/clean_businesses", in_parts=True)
    return jobs.recommend_from_profiles_job(spark, f"{out}/clean_users", f"{out}/clean_businesses",
                                            _path(root, "businesses"), _path(root, "users"),
                                            f"{out}/recommendations")


def recommend(spark, root, lo=100, hi=100, n=10, seed=SEED, min_reviews=1000):
    """Best open restaurant per cohort user, from cleaned profile files; also written as text lines."""
    return _recommend_from_files(spark, root, fresh_dir(spark, "recommend"), lo, hi, n, seed,
                                 min_reviews)


def recommendations_text_export(spark, root, lo=100, hi=100, n=10, seed=SEED, min_reviews=1000):
    """Recommendation rows as '[user_name,user_id,business_name,business_id]' lines."""
    out = fresh_dir(spark, "recommendations_text_export")
    rows = _recommend_from_files(spark, root, out, lo, hi, n, seed, min_reviews)
    lines = read_lines(spark, f"{out}/recommendations/lines")
    # Lines carry no key; pair each with its row's id by rebuilding the line.
    keyed = rows.select("user_id", bracket_line("user_name", "user_id", "business_name",
                                                "business_id").alias("value"))
    return keyed.join(lines.select("value").distinct(), "value", "left_semi") \
        .select("user_id", "value")


def recommend_all_users(spark, root, lo=3, min_reviews=3):
    """Best open restaurant for every qualifying user; no cap and no sampling."""
    out = fresh_dir(spark, "recommend_all_users")
    recs = _recommend(spark, root, lo=lo, hi=None, n=None, min_reviews=min_reviews)
    recs.write.parquet(out)
    return spark.read.parquet(out)


def recommend_joint_idf(spark, root, lo=3, min_reviews=3):
    """As recommend_all_users with one IDF over users and businesses together."""
    return _recommend(spark, root, lo=lo, hi=None, n=None, min_reviews=min_reviews,
                      idf_scope="joint")


def recommend_hashed_terms(spark, root, lo=3, min_reviews=3, num_buckets=1 << 20):
    """As recommend_all_users with terms hashed into 2^20 buckets first."""
    return _recommend(spark, root, lo=lo, hi=None, n=None, min_reviews=min_reviews,
                      num_buckets=num_buckets)


def recommend_limited_places(spark, root, places=None, lo=3, min_reviews=3):
    """One restaurant per user and no more than ``places`` users per restaurant, with nearly the best total match.

    By default there are just enough places for all qualifying users.
    """
    user, business = _sides(spark, root, lo=lo, min_reviews=min_reviews)
    places = places or max(1, math.ceil(user.docs.distinct().count() / max(1, business.docs.distinct().count())))
    weights = (store(side) for side in side_weights(user, business))
    return seats.assign_places(seats.ScoreTable(*nearest.all_scores(*weights, "user_id", "business_id")), places)


def word_count(spark, root):
    """Word counts of the training prose, written as '(word,count)' lines in one file."""
    out = fresh_dir(spark, "word_count")
    lines = Tables(spark, root).training_text.select("value")
    counts = text.word_counts(lines)
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    result = spark.read.parquet(f"{out}/counts")
    write_lines(result.select(pair_line("word", "count").alias("value")), f"{out}/lines",
                single_file=True)
    return result


def csv_round_trip_reviews(spark, root):
    """The review feed written as CSV with a header and read back with original types."""
    out = fresh_dir(spark, "csv_round_trip_reviews")
    write_csv(Tables(spark, root).reviews, f"{out}/csv")
    return read_csv_typed(spark, f"{out}/csv", REVIEWS)


# ---------------------------------------------------------------- sampling

def sample_reviews(spark, root, fraction=0.1, seed=SEED, min_reviews=1000):
    """A repeatable with-replacement sample of popular restaurants' reviews."""
    revs = reviews_of_popular_businesses(spark, root, min_reviews)
    return sampling.sample_with_replacement(revs, ["review_id"], fraction, seed) \
        .withColumn("copy", F.col("copy").cast("int"))


def sample_profiles(spark, root, fraction=0.1, seed=SEED, min_reviews=1000):
    """A repeatable with-replacement sample of business profiles."""
    ids = popular_business_ids(Tables(spark, root).businesses, _current(spark, root, ["review_id", "business_id"]), min_reviews)
    chosen = sampling.sample_with_replacement(ids, ["business_id"], fraction, seed)
    cur = _current(spark, root, ["review_id", "business_id", "text"])
    texts = profiles.concat_texts(profiles.reviews_of(cur, chosen, "business_id"), "business_id")
    return chosen.join(texts, "business_id").select("business_id", F.col("copy").cast("int"), "reviews")


def sample_businesses(spark, root, fraction=0.1, seed=SEED):
    """A repeatable random subset of open restaurants."""
    return sampling.sample_without_replacement(open_restaurants(spark, root), ["business_id"],
                                               fraction, seed)


def dense_ids(spark, root, offset=10, min_reviews=1000):
    """Business profiles numbered consecutively from ``offset``."""
    docs = popular_business_ids(Tables(spark, root).businesses,
                                _current(spark, root, ["review_id", "business_id"]), min_reviews)
    return sampling.dense_ids(docs, "business_id", offset)


# -------------------------------------------------------------------- text

def _current_text(spark, root):
    return _current(spark, root, ["review_id", "text"])


def tokenize(spark, root):
    """White-space tokens of every current review, in order."""
    return text.tokenize(_current_text(spark, root)).withColumn("pos", F.col("pos").cast("int"))


def normalize_tokens(spark, root):
    """Tokens reduced to lower-case ASCII letters, renumbered per review."""
    return text.normalize_tokens(_current_text(spark, root)) \
        .withColumn("pos", F.col("pos").cast("int"))


def strip_punctuation(spark, root):
    """Training lines without punctuation or non-ASCII characters."""
    return text.strip_punctuation(Tables(spark, root).training_text).select("line_no", "value")


def spell_model(spark, root):
    """Word frequencies for spelling correction."""
    return _model(spark, root)


def spell_correct(spark, root):
    """Correction of each distinct normalised review token."""
    return text.spell_corrections(normalize_tokens(spark, root), _model(spark, root))


def stem_words(spark, root):
    """Porter stems of the distinct corrected review words."""
    corr = spell_correct(spark, root)
    return text.stem_table(corr.select(F.col("corrected").alias("word")))


def normalized_review_text(spark, root):
    """One normalised text per current review."""
    return text.normalized_text(_current_text(spark, root))


def remove_stop_words(spark, root):
    """Normalised review tokens without stop words, renumbered."""
    return text.remove_stop_words(_current_text(spark, root), Tables(spark, root).stop_words)


def review_vocabulary(spark, root):
    """Occurrences and review counts of every normalised word."""
    return text.vocabulary(_current_text(spark, root))


def clean_reviews(spark, root):
    """Every current review cleaned; written as a table and read back."""
    out = fresh_dir(spark, "clean_reviews")
    jobs.clean_reviews_job(spark, _path(root, "reviews"), _path(root, "training_text"),
                           _path(root, "word_list"), out)
    return spark.read.parquet(out)


def correct_in_context(spark, root):
    """Every normalised review token with its correction, chosen to fit between its neighbours."""
    return context.correct_in_context(_current_text(spark, root), Tables(spark, root).training_text, _model(spark, root))


def frequent_words_by_period(spark, root):
    """The most frequent words of the twelve months up to each month, from written monthly summaries."""
    dates = _current(spark, root, ["review_id", "date", "text"])
    words = text.remove_stop_words(dates.withColumn("day", F.struct("date")), Tables(spark, root).stop_words, key="day")
    out = fresh_dir(spark, "monthly_summaries")
    periods.monthly_summaries(words.select("day.date", "token")).write.partitionBy("month").parquet(out)
    return periods.frequent_words(spark.read.parquet(out))


def review_phrases(spark, root):
    """Neighbouring words that belong together; also writes each review's text with its phrases as single terms."""
    cur = materialize(_current_text(spark, root))
    found = store(phrases.find_phrases(cur, Tables(spark, root).stop_words))
    phrases.join_phrases(cur, found).write.parquet(fresh_dir(spark, "review_phrases"))
    return found


# ------------------------------------------------------------------ vectors

def _sides(spark, root, lo=3, hi=None, n=None, min_reviews=3) -> tuple[Side, Side]:
    t = Tables(spark, root)
    return recommender_sides(_current(spark, root, ["review_id", "user_id", "business_id",
                                                    "stars", "text"]),
                             t.businesses, t.training_text, t.word_list, lo, hi, n, SEED,
                             min_reviews)


def _side(spark, root, reviews, docs, key) -> Side:
    """Clean term counts of the documents that ``reviews`` make up."""
    counts = materialize(token_counts(reviews, key))
    mapping = text.cleaning_map(counts.select("token"), _model(spark, root))
    return Side(key, docs, clean_term_counts(counts, mapping, key))


def _business_side(spark, root, min_reviews) -> Side:
    t = Tables(spark, root)
    cur = materialize(_current(spark, root, ["review_id", "business_id", "text"]))
    revs = profiles.popular_restaurant_reviews(t.businesses, cur, min_reviews)
    return _side(spark, root, revs, popular_business_ids(t.businesses, cur, min_reviews), "business_id")


def _user_side(spark, root, lo, hi) -> Side:
    cur = materialize(_current(spark, root, ["review_id", "user_id", "stars", "text"]))
    revs = profiles.cohort_reviews(cur, lo, hi, None)
    return _side(spark, root, revs, profiles.cohort_users(cur, lo, hi, None), "user_id")


def term_frequency(spark, root, min_reviews=1000):
    """Occurrences of each term in each cleaned business profile."""
    return _business_side(spark, root, min_reviews).tf


def hashed_term_frequency(spark, root, min_reviews=1000, num_buckets=1 << 20):
    """Business term counts folded into hashed buckets."""
    side = _business_side(spark, root, min_reviews)
    return vectors.hashed_term_frequency(side.tf, "business_id", num_buckets)


def idf(spark, root, min_reviews=1000, min_df=2):
    """Inverse document frequency over the business profiles."""
    side = _business_side(spark, root, min_reviews)
    return vectors.fit_idf(side.tf, side.docs, "business_id", min_df)


def _business_tfidf(spark, root, min_reviews, min_df=2):
    side = _business_side(spark, root, min_reviews)
    return vectors.tfidf(side.tf, vectors.fit_idf(side.tf, side.docs, "business_id", min_df),
                         "business_id")


def tfidf(spark, root, min_reviews=1000):
    """TF-IDF weights of the business profiles."""
    return _business_tfidf(spark, root, min_reviews)


def inverted_index(spark, root, min_reviews=1000):
    """Posting list per term over the business profiles."""
    return vectors.inverted_index(_business_tfidf(spark, root, min_reviews)).orderBy("term")


def _pair_sides(spark, root, lo, hi, min_reviews):
    """User side (all qualifying users) and business side with one cleaning map."""
    t = Tables(spark, root)
    cur = materialize(_current(spark, root, ["review_id", "user_id", "business_id", "stars", "text"]))
    return build_sides(profiles.cohort_reviews(cur, lo, hi, None),
                       profiles.cohort_users(cur, lo, hi, None),
                       profiles.popular_restaurant_reviews(t.businesses, cur, min_reviews),
                       popular_business_ids(t.businesses, cur, min_reviews),
                       _model(spark, root))


def user_business_cosine(spark, root, lo=100, hi=100, min_reviews=1000):
    """Cosine of every qualifying user against every popular restaurant."""
    user, business = _pair_sides(spark, root, lo, hi, min_reviews)
    return user_business_scores(user, business)


def _documents(spark, root, lo, hi, min_reviews):
    user, business = _pair_sides(spark, root, lo, hi, min_reviews)
    uw, bw = side_weights(user, business)
    return (uw.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "term", "weight")
            .unionByName(bw.select(F.lit("business").alias("side"),
                                   F.col("business_id").alias("id"), "term", "weight")))


def _pair_columns(pairs):
    return pairs.select(F.col("side").alias("left_side"), F.col("id").alias("left_id"),
                        F.col("r_side").alias("right_side"), F.col("r_id").alias("right_id"),
                        "score")


def all_pairs_cosine(spark, root, lo=100, hi=100, min_reviews=1000):
    """Exact cosine of every pair of user and business documents."""
    return _pair_columns(similarity.self_cosine_pairs(_documents(spark, root, lo, hi, min_reviews), ["side", "id"]))


def neighbour_lists(spark, root, lo=100, hi=100, min_reviews=1000):
    """Ranked neighbour list per document."""
    return similarity.neighbour_lists(all_pairs_cosine(spark, root, lo, hi, min_reviews))


def threshold_similarity(spark, root, threshold=0.8, lo=100, hi=100, min_reviews=1000):
    """Document pairs whose exact cosine reaches the threshold; pairs that can't reach it are not scored."""
    return _pair_columns(similarity.similar_pairs(_documents(spark, root, lo, hi, min_reviews), ["side", "id"], threshold))


def best_match(spark, root, lo=100, hi=100, min_reviews=1000):
    """Each user's highest-scoring business."""
    return similarity.best_per_key(user_business_cosine(spark, root, lo, hi, min_reviews),
                                   "user_id", "business_id")


def attach_names(spark, root, lo=100, hi=100, min_reviews=1000):
    """Best matches with user and business display names."""
    t = Tables(spark, root)
    return similarity.attach_names(best_match(spark, root, lo, hi, min_reviews), t.users,
                                   t.businesses)


def top_k_recommendations(spark, root, k=5, lo=3, min_reviews=3):
    """Each user's k best open restaurants, ranked."""
    return nearest_businesses(*_pair_sides(spark, root, lo, None, min_reviews), k) \
        .select("user_id", "rank", "business_id", "score")


def recommend_unseen(spark, root, lo=3, min_reviews=3):
    """Best open restaurant per user among those the user has not reviewed."""
    seen = _current(spark, root, ["review_id", "user_id", "business_id"]) \
        .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()) \
        .select("user_id", "business_id")
    return nearest_businesses(*_pair_sides(spark, root, lo, None, min_reviews), skip=seen) \
        .select("user_id", "business_id", "score")


def similar_businesses(spark, root, k=5, min_reviews=3):
    """Each restaurant's k most similar other restaurants."""
    return nearest.nearest_among(materialize(_business_tfidf(spark, root, min_reviews)), "business_id", k) \
        .select("business_id", "rank", "other_id", "score")


def similar_users(spark, root, k=5, lo=3):
    """Each qualifying user's k most similar other users."""
    side = _user_side(spark, root, lo, None)
    weights = vectors.tfidf(side.tf, vectors.fit_idf(side.tf, side.docs, "user_id"), "user_id")
    return nearest.nearest_among(materialize(weights), "user_id", k).select("user_id", "rank", "other_id", "score")


def top_terms_per_business(spark, root, k=10, min_reviews=3):
    """Each restaurant's k most distinctive terms by TF-IDF weight."""
    w = _business_tfidf(spark, root, min_reviews) \
        .withColumn("weight", F.round(F.col("weight"), 6))
    return similarity.top_k_per_key(w, "business_id", "term", k, score="weight") \
        .select("business_id", "rank", "term", "weight")


def reduce_dimensions(spark, root, n=1000, min_reviews=3):
    """TF-IDF weights restricted to the n most widespread terms."""
    side = _business_side(spark, root, min_reviews)
    fitted = vectors.fit_idf(side.tf, side.docs, "business_id")
    kept = vectors.widest_terms(fitted, n)
    return vectors.tfidf(side.tf, fitted, "business_id").join(kept, "term", "left_semi") \
        .select("business_id", "term", "weight")


# --------------------------------------------------------------- streaming

def _streamed(spark, root, name, columns=None):
    return latest_reviews_stream(spark, _path(root, "reviews"), fresh_dir(spark, name), columns)


def stream_latest_reviews(spark, root):
    """Current version of every review, maintained from the feed read as a stream."""
    return _streamed(spark, root, "stream_latest_reviews")


def stream_business_review_counts(spark, root):
    """Review and positive counts per business from the streamed feed."""
    cur = _streamed(spark, root, "stream_business_review_counts", ["review_id", "business_id", "stars", "ingested_at"])
    return cur.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_positive_rating("stars")).alias("positive"))


def stream_daily_review_counts(spark, root):
    """Current reviews per written day, late arrivals included."""
    cur = _streamed(spark, root, "stream_daily_review_counts", ["review_id", "date", "ingested_at"])
    return cur.groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def stream_user_term_counts(spark, root):
    """Each user's normalised term counts over positive current reviews."""
    cur = _streamed(spark, root, "stream_user_term_counts", ["review_id", "user_id", "stars", "text", "ingested_at"])
    return (token_counts(rv.positive_reviews(cur).where(F.col("user_id").isNotNull()), "user_id")
            .select("user_id", F.col("token").alias("term"), F.col("n").alias("tf")))


def stream_word_count(spark, root):
    """Word counts over every delivered review text, as a stream."""
    return word_count_stream(spark, _path(root, "reviews"), fresh_dir(spark, "stream_word_count"))


def stream_profile_weights(spark, root, lo=3, min_reviews=3):
    """Term weights of all user and restaurant profiles, kept up to date from the feed read as a stream."""
    return profile_weights_stream(spark, _path(root, "reviews"), fresh_dir(spark, "stream_profile_weights"), Tables(spark, root).businesses,
                                  _model(spark, root), lo, min_reviews)


def merge_review_updates(spark, root):
    """The feed upserted batch by batch (one batch per ingestion month) into a keyed table."""
    base = fresh_dir(spark, "merge_review_updates")
    return merge_in_batches(spark, Tables(spark, root).reviews, base)


# ---------------------------------------------------------- approximations

def approx_similar_pairs(spark, root, threshold=0.8, lo=100, hi=100, min_reviews=1000):
    """Document pairs at or above the threshold, found by sampled estimation."""
    pairs = sampled_similar_pairs(_documents(spark, root, lo, hi, min_reviews), ["side", "id"],
                                  threshold)
    return pairs.select(F.col("side").alias("left_side"), F.col("id").alias("left_id"),
                        F.col("r_side").alias("right_side"), F.col("r_id").alias("right_id"),
                        "score")


def lsa_business_topics(spark, root, k=10, min_reviews=3):
    """Each restaurant's coordinates on the k strongest latent topics of its TF-IDF vector."""
    topics, _ = latent_topics(_business_tfidf(spark, root, min_reviews), "business_id", k)
    return topics


# ------------------------------------------------- behaviour and evaluation

def _likes(spark, root):
    cur = _current(spark, root, ["review_id", "user_id", "business_id", "stars"])
    return behaviour.likes(cur, open_restaurants(spark, root))


def also_liked_restaurants(spark, root, k=5, min_shared=2):
    """For each open restaurant, the k others that share the most of the users who liked it."""
    pairs = behaviour.liked_together(_likes(spark, root), min_shared)
    return similarity.top_k_per_key(pairs, "business_id", "other_id", k) \
        .select("business_id", "rank", "other_id", "shared", "score")


def friends_favourites(spark, root, k=5):
    """For each user, the k open restaurants not yet reviewed that most friends liked."""
    votes = behaviour.liked_by_friends(behaviour.friendships(Tables(spark, root).users), _likes(spark, root),
                                       _current(spark, root, ["review_id", "user_id", "business_id"]))
    names = open_restaurants(spark, root).withColumnRenamed("name", "business_name")
    return similarity.top_k_per_key(votes, "user_id", "business_id", k, score="n_friends").join(names, "business_id") \
        .select("user_id", "rank", "business_id", "business_name", "n_friends")


def rating_factors(spark, root):
    """Taste factors of users and open restaurants; also writes each user's ten best unseen restaurants."""
    out = fresh_dir(spark, "rating_factors")
    cur = materialize(_current(spark, root, ["review_id", "user_id", "business_id", "stars"]))
    ratings = profiles.reviews_of(rv.valid_reviews(cur), open_restaurants(spark, root), "business_id")
    factors.rating_factors(ratings.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))) \
        .write.parquet(f"{out}/factors")
    found = spark.read.parquet(f"{out}/factors")
    factors.best_unseen(found, cur).write.parquet(f"{out}/recommendations")
    return found


def explain_recommendations(spark, root, k=10, lo=3, min_reviews=3):
    """The k terms that add most to the match of each user with the recommended restaurant."""
    users, businesses = side_weights(*_pair_sides(spark, root, lo, None, min_reviews))
    left = materialize(vectors.l2_normalize(users, "user_id"))
    right = materialize(vectors.l2_normalize(businesses, "business_id"))
    best = nearest.nearest(left, right, "user_id", "business_id", 1)
    terms = similarity.shared_terms(best, left, right, "user_id", "business_id")
    return similarity.top_k_per_key(terms, "user_id", "term", k, score="contribution") \
        .select("user_id", "rank", "business_id", "term", "contribution")


def evaluate_recommendations(spark, root):
    """Where text and popularity rank each user's latest liked restaurant once it is hidden; also writes hit rates."""
    t, out = Tables(spark, root), fresh_dir(spark, "evaluate_recommendations")
    cur = _current(spark, root, ["review_id", "user_id", "business_id", "stars", "text", "date"])
    evaluate.hidden_ranks(cur, t.businesses, t.training_text, t.word_list).write.parquet(f"{out}/ranks")
    ranks = spark.read.parquet(f"{out}/ranks")
    write_csv(evaluate.hit_rates(ranks), f"{out}/hit_rates")
    return ranks


def suggest_categories(spark, root, neighbours=5, min_votes=3, min_reviews=3):
    """Labels for businesses listed without any: those that most of the nearest labelled businesses carry."""
    businesses = Tables(spark, root).businesses
    labels = materialize(listings.category_labels(businesses))
    cur = materialize(profiles.reviews_of(_current(spark, root, ["review_id", "business_id", "text"]), businesses, "business_id"))
    docs = rv.count_by(cur, "business_id").where(F.col("n") >= min_reviews).select("business_id")
    side = _side(spark, root, profiles.reviews_of(cur, docs, "business_id"), docs, "business_id")
    weights = materialize(vectors.tfidf(side.tf, vectors.fit_idf(side.tf, docs, "business_id"), "business_id"))
    close = nearest.nearest(weights.join(labels, "business_id", "left_anti"), weights.join(labels, "business_id", "left_semi"),
                            "business_id", "business_id", neighbours)
    return (close.join(labels.toDF("r_business_id", "label"), "r_business_id").groupBy("business_id", "label")
            .agg(F.count(F.lit(1)).alias("votes")).where(F.col("votes") >= min_votes))


# ------------------------------------------------- what reviews tell

def rating_shifts(spark, root, least=10):
    """When each open restaurant's ratings changed most, with their means before and after."""
    cur = rv.valid_reviews(_current(spark, root, ["review_id", "user_id", "business_id", "stars", "date"]))
    return shifts.rating_shifts(profiles.reviews_of(cur, open_restaurants(spark, root), "business_id"), least)


def _with_words(spark, root, reviews):
    """Reviews with the words of their clean text as an array."""
    clean = clean_review_texts(reviews.select("review_id", "text"), _model(spark, root))
    return reviews.drop("text").join(clean.select("review_id", F.array_remove(F.split("text", " "), "").alias("words")), "review_id")


def restaurant_digests(spark, root, k=3, most_words=100, min_reviews=3):
    """Up to k short reviews of each restaurant that together hold most of what sets it apart."""
    cur = materialize(_current(spark, root, ["review_id", "business_id", "text"]))
    popular = store(popular_business_ids(Tables(spark, root).businesses, cur, min_reviews))
    reviews = store(_with_words(spark, root, profiles.reviews_of(cur, popular, "business_id")))
    tf = store(reviews.select("business_id", F.explode("words").alias("term")).groupBy("business_id", "term")
               .agg(F.count(F.lit(1)).alias("tf")))
    weights = vectors.tfidf(tf, vectors.fit_idf(tf, popular, "business_id"), "business_id")
    short = reviews.where(F.size("words").between(1, most_words))
    words = short.select("business_id", "review_id", F.explode(F.array_distinct("words")).alias("term"))
    return (digests.choose_quotes(words, weights, k).join(cur.select("review_id", "text"), "review_id")
            .select("business_id", "rank", "review_id", "gain", "text"))


def ratings_from_text(spark, root, penalty=10.0):
    """Ratings for reviews whose own is unreadable, learned from the words of rated ones.

    Also writes the weight of each word, and the mean error on a held-out fifth of the rated reviews.
    """
    cur = rv.with_reject_reason(_current(spark, root, ["review_id", "user_id", "business_id", "stars", "text"]))
    cur = cur.where(F.coalesce("reason", F.lit("bad_stars")) == "bad_stars").select(
        "review_id", F.when(F.col("reason").isNull(), parse_number("stars")).alias("stars"), "text")
    reviews = materialize(_with_words(spark, root, materialize(cur)))
    rated, out = reviews.where(F.col("stars").isNotNull()), fresh_dir(spark, "ratings_from_text")
    unrated = reviews.where(F.col("stars").isNull())
    model = ratings.learn_ratings(rated, penalty)
    if model is None:  # no words to learn from
        return unrated.select("review_id", rated.agg(F.avg("stars")).scalar().alias("rating"))
    model.weights(reviews).write.parquet(f"{out}/weights")
    write_csv(ratings.held_out_error(rated, F.pmod(F.xxhash64("review_id"), F.lit(5)) == 0, penalty=penalty), f"{out}/held_out_error")
    return model.predict(unrated).select("review_id", "rating")


# ----------------------------------------------------------- exploration

def business_category_counts(spark, root):
    """Open businesses per category label (each business counts a label once)."""
    conformed = listings.conform_businesses(Tables(spark, root).businesses)
    labels = conformed.where(F.col("is_open") == 1).select(
        "business_id", F.explode(F.array_distinct("categories_list")).alias("category"))
    return labels.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def user_rating_stats(spark, root):
    """Per user: current reviews, positive ones, mean valid rating and mean normalised length.

    Helps choose cohort thresholds that select users at a given data size.
    """
    cur = _current(spark, root, ["review_id", "user_id", "stars", "text"]) \
        .where(F.col("user_id").isNotNull())
    rated = cur.select("user_id", parse_number("stars").alias("v"), is_valid_rating("stars").alias("valid"),
                       F.size(normalized_tokens("text")).alias("words"))
    return rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("v") > 3, True)).alias("n_positive"),
        F.round(F.avg(F.when(F.col("valid"), F.col("v"))), 6).alias("mean_stars"),
        F.round(F.avg("words"), 6).alias("mean_words"))


def cohort_coverage(spark, root, lo=3, hi=None, min_reviews=3):
    """Share of each qualifying user's positive reviews that fall on restaurants the recommender can name."""
    cur = _current(spark, root, ["review_id", "user_id", "business_id", "stars"])
    candidates = (businesses_with_min_count(spark, root, min_reviews)
                  .select("business_id", F.lit(1).alias("covered")))
    counts = (rv.positive_reviews(cur).where(F.col("user_id").isNotNull())
              .join(candidates, "business_id", "left").groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count("covered").alias("n_covered")))
    return profiles.users_in_range(counts, lo, hi).select(
        "user_id", F.col("n").alias("n_positive"), "n_covered", (F.col("n_covered") / F.col("n")).alias("share"))
