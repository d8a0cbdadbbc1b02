"""Repeatable sampling and dense numbering."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from palate.operators import sampling


def _rows(spark, n, parts):
    return spark.range(n).select(F.format_string("k%05d", "id").alias("key")).repartition(parts)


def test_poisson_sample_is_repeatable_across_partitionings(spark):
    a = sampling.sample_with_replacement(_rows(spark, 5000, 1), ["key"], 0.1, 3)
    b = sampling.sample_with_replacement(_rows(spark, 5000, 7), ["key"], 0.1, 3)
    ra = sorted((r.key, r.copy) for r in a.collect())
    assert ra == sorted((r.key, r.copy) for r in b.collect())
    assert abs(len(ra) - 500) <= 4 * math.sqrt(500) + 1
    copies = {}
    for k, c in ra:
        copies.setdefault(k, []).append(c)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in copies.values())


def test_poisson_cdf_ends_at_one():
    cdf = sampling.poisson_cdf(0.1)
    assert cdf[0] == math.exp(-0.1) and 1 - cdf[-1] < 1e-12


def test_bernoulli_sample_repeatable_and_sized(spark):
    a = {r.key for r in sampling.sample_without_replacement(_rows(spark, 4000, 2), ["key"], 0.1, 1).collect()}
    b = {r.key for r in sampling.sample_without_replacement(_rows(spark, 4000, 5), ["key"], 0.1, 1).collect()}
    assert a == b
    assert abs(len(a) - 400) <= 4 * math.sqrt(400 * 0.9) + 1


def test_choose_n_is_repeatable(spark):
    a = [r.key for r in sampling.choose_n(_rows(spark, 300, 1), "key", 10, 9).collect()]
    b = [r.key for r in sampling.choose_n(_rows(spark, 300, 6), "key", 10, 9).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 10


def test_dense_ids_have_no_gaps_and_repeat(spark):
    found = []
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for parts, setting in ((3, "4"), (8, "9")):
        spark.conf.set("spark.sql.shuffle.partitions", setting)
        found.append({(r.key, r.idx) for r in sampling.dense_ids(_rows(spark, 1000, parts), "key", offset=10).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sorted(i for _, i in found[0]) == list(range(10, 1010))
    assert found[0] == found[1]


def test_poisson_rates_without_a_table_are_refused():
    assert sampling.poisson_cdf(600.0)[-1] > 1 - 1e-9
    with pytest.raises(ValueError):
        sampling.poisson_cdf(1000.0)
