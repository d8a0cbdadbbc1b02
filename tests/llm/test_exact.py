"""The audit of sources, lookup clustering and exact search against brute force on small rows made up for the tests."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from palate.llm.divergence import audit_sources
from palate.llm.exact_search import asked, choose_pivots, greatest_products, needed_cells
from palate.llm.lookup_clusters import cluster_vectors, nearest

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows, least, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = set()
    for lang in holders:
        kept = [term for term, n in holders[lang].items() if n >= least]
        sources = {source: c for (name, source), c in counts.items() if name == lang}
        everything = sum(sources.values(), Counter())

        def shares(used):
            total = sum(used[t] for t in kept) + 2 * len(kept)
            return [1 + 1_000_000_000 * (used[t] + 2) // total for t in kept]

        usual = shares(everything)
        for source, used in sources.items():
            own = shares(used)
            pairs = {other: sum((p - q) ** 2 // (p + q) for p, q in zip(own, shares(c))) for other, c in sources.items() if other != source}
            terms = {t: (p - q) ** 2 // (p + q) for t, p, q in zip(kept, own, usual) if used[t] and p > q}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))
                found |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ordered[:most])}
    return found


def test_audit_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    words = ["The", "the,", "(the)", "x-ray", "ÉTÉ", "été", "漢字", "a1b2", " wide", "İ", "don't", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(str(rng.choice(["en", "de"])), str(rng.choice(["s1", "s2", "é"])), " ".join(rng.choice(words[i % 7:], 12))) for i in range(120)]
    rows += [(None, "s1", "the " * 3000), (None, None, None), ("en", "empty", ""), ("en", "s2", "x" * 40_000), ("xx", "one", "only"), *rows[:5]]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, source string, text string, term string, n int")
    for cells in (1, 1 << 21):  # many blocks, or one
        found = audit_sources(docs, least_documents=6, top_terms=4, block_cells=cells).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_audit(rows, 6, 4)
    assert audit_sources(docs.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<double>, cluster string, score string"


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], VECTORS)


def test_lookup_distances_equal_plain_ones():
    rng = np.random.default_rng(2)
    points, centroids = rng.integers(-50, 50, (200, 9)), rng.integers(-50, 50, (5, 9))
    points[3] = centroids[4] = centroids[1]
    squares = ((points[:, None] - centroids) ** 2).sum(axis=2)
    found, distances = nearest(points, centroids)
    assert (found == squares.argmin(axis=1)).all() and (distances == squares.min(axis=1)).all() and found[3] == 1


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(5, rows[5][1]), (6, rows[5][1])]  # a repeated row, and another vector under a key in use
    odd = [(400, None), (401, [1.0] * 7), (402, [None] + [1.0] * 7), (403, [math.inf] * 8), (404, [math.nan] * 8), (405, [])]
    found = sorted(map(tuple, cluster_vectors(vectors(spark, rows + odd), size=8, clusters=4).collect()))
    whole = np.floor(np.array([v for _, v in rows]) * 64).astype(int)
    order = sorted(range(len(rows)), key=lambda i: (sha256(f"1:{rows[i][0]}".encode()).hexdigest(), whole[i].tolist()))
    centroids = whole[order[:4]]
    for _ in range(3):
        clusters = ((whole[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([whole[clusters == c].sum(axis=0) // (clusters == c).sum() if (clusters == c).any() else centroids[c] for c in range(4)])
    squares = ((whole[:, None] - centroids) ** 2).sum(axis=2)
    clusters, distances = squares.argmin(axis=1), squares.min(axis=1)
    assert found == sorted((key, int(c), int(d), int(distances[clusters == c].sum()), int(distances.sum()),
                            sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for (key, _), c, d in zip(rows, clusters, distances))
    few = cluster_vectors(vectors(spark, rows[:2]), size=8).toPandas()
    assert sorted(few["cluster"]) == [0, 1] and (few["inertia"] == 0).all()
    assert cluster_vectors(vectors(spark, odd), size=8).count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(vectors(spark, [(1, [1e30] * 8)]), size=8)


@pytest.mark.parametrize("cell_rows, team_size", [(40, 7), (4096, 4096)])
def test_search_equals_brute_force(spark, cell_rows, team_size):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 10)) * 4
    points = centres[rng.integers(6, size=500)] + rng.normal(size=(500, 10)) * 0.1
    points[100:160] = points[0]  # many copies, so ties reach beyond k
    points[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(3, points[9].tolist())]
    odd = [(600, None), (610, [1.0]), (620, [None] * 10), (630, [math.nan] * 10), (640, [-math.inf] * 10)]
    found = greatest_products(vectors(spark, rows + odd), F.col("vec_id") % 10 == 0, k=4, scale=256, cell_rows=cell_rows, team_size=team_size)
    ids, whole = np.array([i for i, _ in rows]), np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    expected = set()
    for query in range(0, 500, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:4]
        expected |= {(query, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(best)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_search_on_few_rows(spark):
    few = vectors(spark, [(0, [1.0, 2.0]), (1, [3.0, 0.5]), (2, [0.0, 0.0])])
    found = greatest_products(few, F.col("vec_id") == 0, scale=2)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 16), (0, 2, 2, 0)]
    assert greatest_products(few, F.lit(False)).count() == 0 and greatest_products(few.limit(0), F.lit(True)).count() == 0
    assert greatest_products(few.where("vec_id = 0"), F.lit(True)).count() == 0


def test_groups_of_queries_need_few_cells():
    """With well separated vectors of one length, the bounds leave out most cells."""
    rng = np.random.default_rng(5)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    points = np.repeat(centres, 60, axis=0) * 100 + rng.normal(size=(960, 16))
    space = choose_pivots(points, float(np.linalg.norm(points, axis=1).max()), 40)
    cell, distance = space.cells(space.extended(points))
    near = pd.DataFrame({"cell": cell, "distance": distance}).sort_values("distance").groupby("cell").head(4)
    own, reach = space.cells(asked(points[::20]))
    queries = pd.DataFrame({"asking": own, "reach": reach}).groupby("asking", as_index=False).max()
    needed = needed_cells(space, near, queries, 4)
    used = sum(((cell == r.cell) & (distance >= r.low) & (distance <= r.high)).sum() for r in needed.itertuples())
    assert used < 0.5 * len(points) * len(queries)
