"""Mix sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled order.  A document's virtual
finish time is the number of the source's words up to its end divided by
the source's target; sorting all queues by it interleaves the sources in
proportion to their targets, and the mix ends at the total budget.  Sources
that must give more words than they have queue again from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palate.llm.running import hash_slice, running_total, slice_bits
from palate.session import materialize


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget_share: float, max_repeats: int) -> DataFrame:
    """Words each source should give: columns source, source_size, target.

    ``sizes`` has one row per source.  Sources in the order of their names,
    null last, take the weights in turn.  They share ``budget_share`` times
    all words by weight; a target stops at ``max_repeats`` times the source,
    and the rest is shared again by the others.  That fixed point has one
    level: each target is the smaller of its stop and level x weight.  The
    level follows from running sums over the sources in the order in which
    they reach their stops.
    """
    everything = Window.partitionBy(F.lit(0))
    named = everything.orderBy(F.col("source").asc_nulls_last())
    ranked = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    full_before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    still_open = ranked.rowsBetween(0, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    shares = (sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(named) - 1) % len(weights) + 1))
              .withColumn("stop", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("full_at", F.col("stop") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * budget_share)
              .withColumn("level", (F.col("budget") - F.coalesce(F.sum("stop").over(full_before), F.lit(0.0)))
                          / F.sum("weight").over(still_open)))
    # The level rises as full sources leave the sharing and falls once a source that isn't full would.
    level = F.max("level").over(everything)
    return (shares.withColumn("level", level)
            .select("source", "source_size", F.least("stop", F.col("level") * F.col("weight")).alias("target")))


def place(key: str, seed: int) -> Column:
    """A document's place in its source's queue."""
    return F.xxhash64(F.lit(seed), F.col(key))


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
             weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5, max_repeats: int = 2,
             seed: int = 17) -> DataFrame:
    """How far the mix gets in each source's queue.

    One row per source: source, source_size, target, last_turn, last_place.
    The mix takes every document ``last_turn - 1`` times and those up to
    ``last_place`` once more; see ``times_taken``.  ``docs`` needs its key,
    source and size in words only, and is read several times.
    """
    rows = docs.select(F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       place(key, seed).alias("place"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes, weights, budget_share, max_repeats)
    bits = slice_bits(docs.count())
    queued = running_total(rows.withColumn("named", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")))
                           .withColumn("part", hash_slice(F.col("place"), bits)),
                           ["named"], "part", ["place"], "size", "done")
    turns = (queued.alias("q").join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
             .where(F.col("target") > 0)
             .select("q.source", "size", "place", "done", "source_size", "target",
                     F.explode(F.sequence(F.lit(1), F.ceil(F.col("target") / F.col("source_size")).cast("int") + 1)).alias("turn"))
             .where(F.col("turn") <= max_repeats)
             .withColumn("finish", ((F.col("turn") - 1) * F.col("source_size") + F.col("done")) / F.col("target"))
             .withColumn("all", F.lit(0)).withColumn("stretch", F.floor(F.col("finish") * 2 ** bits)))
    budget = targets.agg(F.sum("target")).scalar()
    taken = running_total(turns, ["all"], "stretch", ["finish", "place"], "size", "total").where(F.col("total") <= budget)
    ends = taken.groupBy("source").agg(F.max(F.struct("turn", "place")).alias("last"))
    return (targets.alias("t").join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
            .select("t.source", "source_size", "target", F.coalesce("last.turn", F.lit(1)).alias("last_turn"), F.col("last.place").alias("last_place")))


def times_taken(key: str = "doc_id", seed: int = 17) -> Column:
    """How often the mix takes a document, from the columns of its source's plan."""
    return F.col("last_turn") - 1 + F.coalesce((place(key, seed) <= F.col("last_place")).cast("int"), F.lit(0))


def with_plan(docs: DataFrame, source: Column, plan: DataFrame, most_sources: int = 100_000) -> DataFrame:
    """Join documents to their source's row of the plan.

    With up to ``most_sources`` sources the plan is sent to all tasks, so
    documents stay where they are and a large source needs no task of its own.
    """
    plan = materialize(plan.withColumnRenamed("source", "_source"))
    if plan.count() <= most_sources:
        plan = F.broadcast(plan)
    return docs.join(plan, source.eqNullSafe(F.col("_source"))).drop("_source")
