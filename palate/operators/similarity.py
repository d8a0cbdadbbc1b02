"""Cosine similarity between sparse vectors, and ranking of the scores.

Products of weights are summed per pair of documents that share a term, in
one of two layouts:

- :func:`block_dot`, for texts, where most pairs share some term.  Both sides
  are cut into blocks of documents, and each pair of blocks is one unit of
  work that holds all terms of its documents.  A pair is summed in one task,
  so only vectors are shuffled, never sums of pairs.
- :func:`pair_dot`, for vectors of which few pairs share a term.  It joins on
  the term.  A term carried by many documents on both sides (a *hot* term)
  would put df_left x df_right products into one task; such terms are spread
  over a grid of blocks: left rows pick one block row by a hash of their
  document and are copied to every block column, right rows the reverse.
  Every pair still meets exactly once, and no task receives more than about
  ``pairs_per_task`` products of one term.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palate.operators.vectors import l2_normalize
from palate.session import materialize

DEFAULT_PAIRS_PER_TASK = 4_000_000
LEAST_BLOCKS = 8  # per side, so that small tables occupy some dozens of cores too


def _grid(stats: DataFrame, pairs_per_task: int) -> DataFrame:
    """Per term: a block rows and b block columns with a*b ~ ldf*rdf/pairs_per_task."""
    pairs = F.col("ldf").cast("double") * F.col("rdf").cast("double")
    blocks = F.greatest(F.lit(1.0), F.ceil(pairs / F.lit(float(pairs_per_task))))
    a = F.least(F.col("ldf"), F.greatest(F.lit(1), F.round(F.sqrt(
        blocks * F.col("ldf") / F.col("rdf"))).cast("long")))
    return (stats.withColumn("_a", a.cast("int"))
            .withColumn("_b", F.least(F.col("rdf"), F.ceil(blocks / F.col("_a"))).cast("int"))
            .select("term", "_a", "_b"))


def _doc_hash(cols: list[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in cols])


def pair_dot(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
             value: str = "weight", pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
             pair_filter=None) -> DataFrame:
    """Sum over shared terms of left.value * right.value, per (left doc, right doc).

    ``left`` and ``right`` hold ``(*keys, term, value)`` with one row per
    document and term.  Output columns are the left keys, the right keys
    (renamed ``r_<name>`` when names clash) and ``dot``.  ``pair_filter``
    may restrict pairs (for example to one ordering of a self-join) before
    the products are summed.
    """
    l = left.select(*left_keys, "term", F.col(value).alias("_lv"))
    r_names = {c: (f"r_{c}" if c in left_keys else c) for c in right_keys}
    r = right.select(*[F.col(c).alias(n) for c, n in r_names.items()], "term",
                     F.col(value).alias("_rv"))
    stats = (l.groupBy("term").agg(F.count(F.lit(1)).alias("ldf"))
             .join(r.groupBy("term").agg(F.count(F.lit(1)).alias("rdf")), "term"))
    grid = _grid(stats, pairs_per_task)
    l = (l.join(grid, "term")
         .withColumn("_la", F.pmod(_doc_hash(left_keys), F.col("_a")).cast("int"))
         .withColumn("_lb", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
         .drop("_a", "_b"))
    r = (r.join(grid, "term")
         .withColumn("_lb", F.pmod(_doc_hash(list(r_names.values())), F.col("_b")).cast("int"))
         .withColumn("_la", F.explode(F.sequence(F.lit(0), F.col("_a") - 1)))
         .drop("_a", "_b"))
    # A given number of partitions keeps adaptive execution from merging those that are small but form many products.
    parts, met = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["term", "_la", "_lb"]
    joined = l.repartition(parts, *met).join(r.repartition(parts, *met), met)
    if pair_filter is not None:
        joined = joined.where(pair_filter)
    keys = list(left_keys) + list(r_names.values())
    return joined.groupBy(*keys).agg(F.sum(F.col("_lv") * F.col("_rv")).alias("dot"))


def _block_count(docs: DataFrame, keys: list[str], docs_per_block: int) -> int:
    """Blocks for one side; an estimate of the number of documents will do."""
    n = docs.agg(F.approx_count_distinct(_doc_hash(keys))).first()[0]
    return max(LEAST_BLOCKS, math.ceil(n / docs_per_block))


def block_dot(left: DataFrame, right: DataFrame | None, left_keys: list[str], right_keys: list[str],
              pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """As :func:`pair_dot` on ``weight``, with at most about ``pairs_per_task`` pairs in a pair of blocks.

    Without ``right``, the documents of ``left`` are paired with each other:
    each unordered pair is formed once, in no particular order.

    Grouping by block pair and term, and then by document pair, keeps the
    partitioning by block pair, so both happen where the rows are.  Inputs
    are read more than once and should be materialised.
    """
    among, right = right is None, left if right is None else right
    r_names = {c: (f"r_{c}" if c in left_keys else c) for c in right_keys}
    docs_per_block = max(1, math.isqrt(pairs_per_task))
    rows = _block_count(left, left_keys, docs_per_block)
    columns = rows if among else _block_count(right, right_keys, docs_per_block)
    row = F.pmod(_doc_hash(left_keys), F.lit(rows)).cast("int")
    column = F.pmod(_doc_hash(right_keys), F.lit(columns)).cast("int")
    l = left.select("term", F.struct(*left_keys, F.col("weight").alias("_lv")).alias("_l"), row.alias("_row"),
                    F.explode(F.sequence(row if among else F.lit(0), F.lit(columns - 1))).alias("_column"))
    r = right.select("term", F.struct(*[F.col(c).alias(n) for c, n in r_names.items()], F.col("weight").alias("_rv")).alias("_r"),
                     column.alias("_column"), F.explode(F.sequence(F.lit(0), column if among else F.lit(rows - 1))).alias("_row"))
    # A given number of partitions keeps adaptive execution from merging those that are small but form many products.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    products = (l.unionByName(r, allowMissingColumns=True).repartition(parts, "_row", "_column")
                .groupBy("_row", "_column", "term").agg(F.collect_list("_l").alias("_ls"), F.collect_list("_r").alias("_rs"))
                .select("_row", "_column", "_rs", F.inline("_ls")).select("*", F.inline("_rs")))
    if among:
        products = products.where((F.col("_row") < F.col("_column")) | (F.struct(*left_keys) < F.struct(*r_names.values())))
    keys = [*left_keys, *r_names.values()]
    return (products.groupBy("_row", "_column", *keys).agg(F.sum(F.col("_lv") * F.col("_rv")).alias("dot"))
            .select(*keys, "dot"))


def cosine_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Cosine of every left/right document pair sharing a weighted term.

    Returns left_key, right_key and ``score`` rounded to 6 places, positive only.
    """
    return unit_cosines(materialize(l2_normalize(left, left_key)), materialize(l2_normalize(right, right_key)),
                        left_key, right_key, pairs_per_task)


def unit_cosines(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """As :func:`cosine_pairs`, for weights that have unit length already."""
    dots = block_dot(left, right, [left_key], [right_key], pairs_per_task)
    rk = right_key if right_key != left_key else f"r_{right_key}"
    return (dots.select(left_key, rk, F.round(F.col("dot"), 6).alias("score"))
            .where(F.col("score") > 0))


def shared_terms(pairs: DataFrame, left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """What each common term adds to the cosine of each pair: the keys, term, contribution (6 places, > 0).

    ``left`` and ``right`` hold weights of unit length.
    """
    other = right.select(right_key, "term", F.col("weight").alias("_other"))
    return (pairs.select(left_key, right_key).join(left, left_key).join(other, [right_key, "term"])
            .select(left_key, right_key, "term", F.round(F.col("weight") * F.col("_other"), 6).alias("contribution"))
            .where(F.col("contribution") > 0))


def self_cosine_pairs(docs: DataFrame, keys: list[str],
                      pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Cosine of every unordered pair of distinct documents of one table.

    Each pair is emitted once, with the left key tuple below the right one.
    Output: the keys, ``r_<key>`` for the partner, and ``score`` (6 places, > 0).
    """
    for_norm = F.struct(*[F.col(k) for k in keys])
    normed = materialize(l2_normalize(docs.withColumn("_doc", for_norm), "_doc").drop("_doc"))
    ends = [F.struct(*keys), F.struct(*[F.col(f"r_{k}").alias(k) for k in keys])]
    return (block_dot(normed, None, keys, keys, pairs_per_task)
            .select(F.least(*ends).alias("_l"), F.greatest(*ends).alias("_r"), F.round("dot", 6).alias("score"))
            .where(F.col("score") > 0)
            .select("_l.*", *[F.col(f"_r.{k}").alias(f"r_{k}") for k in keys], "score"))


def rare_parts(normed: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """The rarer terms of each document, without which no cosine can reach ``threshold``.

    Terms are taken from the most common to the rarest; those before the
    length of what was taken reaches the threshold are left out.  Adds
    ``_rest``, the length of what is left out.  ``normed`` has documents of unit length.
    """
    common = normed.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    order = Window.partitionBy(*keys).orderBy(F.desc("_df"), "term").rowsBetween(Window.unboundedPreceding, 0)
    rows = normed.join(common, "term").withColumn("_square", F.sum(F.col("weight") * F.col("weight")).over(order))
    outside = F.sqrt(F.greatest(F.min(F.col("_square") - F.col("weight") * F.col("weight")).over(Window.partitionBy(*keys)), F.lit(0.0)))
    return rows.where(F.col("_square") >= threshold * threshold).select(*keys, "term", "weight", outside.alias("_rest"))


def similar_pairs(docs: DataFrame, keys: list[str], threshold: float, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """The pairs of :func:`self_cosine_pairs` whose score is at least ``threshold``, without scoring the others.

    The rarest term that two documents share lies in the rare parts of both,
    or their cosine falls short: all they share would then be in a part that is shorter than the threshold.
    So only rare parts are joined, which leaves out the common terms that
    nearly all pairs share.  What a pair has in common there, plus the longer of the parts left out,
    bounds its cosine; pairs that may still reach the threshold are scored in full.
    """
    least = max(threshold - 1e-6, 0.0)  # scores are compared after rounding
    normed = materialize(l2_normalize(docs.withColumn("_doc", F.struct(*keys)), "_doc").drop("_doc"))
    rare = materialize(rare_parts(normed, keys, least))
    others = [f"r_{k}" for k in keys]
    rest = rare.select(*keys, "_rest").distinct()
    shared = pair_dot(rare, rare, keys, keys, pairs_per_task=pairs_per_task, pair_filter=F.struct(*keys) < F.struct(*others))
    found = (shared.join(rest, keys).join(rest.toDF(*others, "_r_rest"), others)
             .where(F.col("dot") + F.greatest("_rest", "_r_rest") >= least).select(*keys, *others))
    right = normed.select(*[F.col(k).alias(o) for k, o in zip(keys, others)], "term", F.col("weight").alias("_other"))
    return (found.join(normed, keys).join(right, [*others, "term"]).groupBy(*keys, *others)
            .agg(F.round(F.sum(F.col("weight") * F.col("_other")), 6).alias("score"))
            .where((F.col("score") >= threshold) & (F.col("score") > 0)))


def cross_side_pairs(pairs: DataFrame, left: str = "user", right: str = "business") -> DataFrame:
    """The block of an all-pairs result between two sides, oriented left to right.

    ``pairs`` has (left_side, left_id, right_side, right_id, score) with each
    unordered pair once; the result has ``{left}_id``, ``{right}_id``, score.
    """
    forward = pairs.where((F.col("left_side") == left) & (F.col("right_side") == right)) \
        .select(F.col("left_id").alias(f"{left}_id"), F.col("right_id").alias(f"{right}_id"), "score")
    backward = pairs.where((F.col("left_side") == right) & (F.col("right_side") == left)) \
        .select(F.col("right_id").alias(f"{left}_id"), F.col("left_id").alias(f"{right}_id"), "score")
    return forward.unionByName(backward)


def best_per_key(scores: DataFrame, key: str, other: str, score: str = "score") -> DataFrame:
    """Per key, the row with the highest score, ties to the lowest ``other``.

    A partial aggregate (min of a (-score, other) struct), so a key with many
    candidates is reduced on the map side before any shuffle.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(other).alias("o")))
    return (scores.groupBy(key).agg(best.alias("_b"))
            .select(key, F.col("_b.o").alias(other), (-F.col("_b.neg")).alias(score)))


def top_k_per_key(scores: DataFrame, key: str, other: str, k: int, score: str = "score",
                  rank: str = "rank") -> DataFrame:
    """Per key, the k best rows by score descending then ``other`` ascending, ranked 1..k.

    The rank filter is planned as a window group limit, which keeps at most
    k rows per key in each partition before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(other).asc())
    return (scores.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
            .withColumn(rank, F.col(rank).cast("int")))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair (left_side, left_id, right_side, right_id, score) seen from both ends."""
    a = pairs.select(F.col("left_side").alias("side"), F.col("left_id").alias("id"),
                     F.col("right_side").alias("o_side"), F.col("right_id").alias("o_id"), "score")
    b = pairs.select(F.col("right_side").alias("side"), F.col("right_id").alias("id"),
                     F.col("left_side").alias("o_side"), F.col("left_id").alias("o_id"), "score")
    return a.unionByName(b)


def neighbour_lists(pairs: DataFrame) -> DataFrame:
    """One row per document: its partners sorted by score desc, then side, then id."""
    ends = both_directions(pairs)
    ordered = F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("neg"), F.col("o_side").alias("side"),
                 F.col("o_id").alias("id"))))
    return (ends.groupBy("side", "id").agg(ordered.alias("_n"))
            .select("side", "id", F.transform("_n", lambda x: F.struct(
                x["side"].alias("side"), x["id"].alias("id"), (-x["neg"]).alias("score")))
                .alias("neighbours")))


def attach_names(matches: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add user and business display names; never adds or drops match rows."""
    from palate.operators.listings import business_names, user_names
    return (matches.join(user_names(users), "user_id", "left")
            .join(business_names(businesses), "business_id", "left")
            .select("user_name", "user_id", "business_name", "business_id", "score"))
