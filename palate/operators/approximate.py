"""Sampled all-pairs similarity above a threshold (DIMSUM sampling).

Each document is first scaled so its largest weight is 1.  Its entries are
then kept with probability
``p = min(1, sqrt(gamma) / norm)`` and scaled by ``1 / min(sqrt(gamma), norm)``,
with ``gamma = oversample * 10 ln(#documents) / threshold`` after Zadeh and
Goel's DIMSUM.  The sum of products over shared kept terms is then an
unbiased estimate of the cosine, and far fewer products are formed for
long documents.  Pairs whose estimate reaches ``candidate_cut * threshold``
are rescored exactly, so every returned score is the exact cosine; the
oversampling and the low cut keep pairs at or above the threshold among
the candidates with high probability.  Sampling decisions come from
a hash of (seed, document, term), so results repeat on any layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.operators.similarity import DEFAULT_PAIRS_PER_TASK, pair_dot
from palate.operators.vectors import l2_normalize
from palate.session import materialize


def _uniform(*cols, seed: int) -> "F.Column":
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 31)).cast("double") / float(1 << 31)


def sampled_similar_pairs(docs: DataFrame, keys: list[str], threshold: float = 0.8,
                          seed: int = 11, oversample: float = 4.0, candidate_cut: float = 0.25,
                          pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Pairs of documents (keys, r_keys, score) with exact cosine found by sampling.

    ``docs`` holds ``(*keys, term, weight)``.  Returns each unordered pair
    once, left key tuple below the right one, with score rounded to 6 places.
    """
    doc = F.struct(*[F.col(k) for k in keys])
    # DIMSUM's bounds assume entries of at most 1; cosine does not change
    # when a document is scaled, so each is divided by its largest weight.
    top = docs.groupBy(*keys).agg(F.max(F.abs("weight")).alias("_top"))
    docs_scaled = (docs.join(top, keys).where(F.col("_top") > 0)
                   .withColumn("weight", F.col("weight") / F.col("_top")).drop("_top"))
    norms = docs_scaled.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("_norm"))
    n_docs = norms.agg(F.count(F.lit(1))).scalar()
    gamma_root = F.sqrt(F.lit(10.0 * oversample) * F.log(F.greatest(n_docs, F.lit(2)))
                        / F.lit(threshold))
    weighted = (docs_scaled.join(norms, keys)
                .withColumn("_p", F.least(F.lit(1.0), gamma_root / F.col("_norm")))
                .withColumn("_q", F.least(gamma_root, F.col("_norm"))))
    kept = materialize(weighted.where(_uniform(*[F.col(k) for k in keys], F.col("term"), seed=seed) < F.col("_p"))
            .select(*keys, "term", (F.col("weight") / F.col("_q")).alias("weight")))
    right_doc = F.struct(*[F.col(f"r_{k}") for k in keys])
    estimates = pair_dot(kept, kept, keys, keys,
                         pairs_per_task=pairs_per_task, pair_filter=doc < right_doc)
    candidates = materialize(estimates.where(F.col("dot") >= threshold * candidate_cut)
                             .select(*keys, *[f"r_{k}" for k in keys]))
    normed = materialize(l2_normalize(docs.withColumn("_doc", doc), "_doc").drop("_doc"))
    left_rows = candidates.join(normed, keys)
    right = normed.select(*[F.col(k).alias(f"r_{k}") for k in keys], "term",
                          F.col("weight").alias("_rw"))
    exact = (left_rows.join(right, [f"r_{k}" for k in keys] + ["term"])
             .groupBy(*keys, *[f"r_{k}" for k in keys])
             .agg(F.round(F.sum(F.col("weight") * F.col("_rw")), 6).alias("score")))
    return exact.where(F.col("score") >= threshold / 2.0)
