"""The recommender against a plain-Python computation of the same definition.

Everything is recomputed here without Spark: current versions, rating
parsing, cohorts, tokenising, spelling correction, Porter stemming (the
independent plain version), TF-IDF per side or jointly, cosine and best match.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter

import pandas as pd
import pytest

from palate.functions.hashing import murmur3_32
from palate.plans import catalog
from palate.plans.evaluate import hit_rates
from tests import porter_plain
from tests.conftest import data
from tests.test_text import _one_edit

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _num(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if NUMBER.fullmatch(t) else None


def _tokens(text):
    out = []
    for tok in re.findall(r"[^ \t\n\x0b\f\r]+", text or ""):
        norm = re.sub("[^A-Za-z]", "", tok).lower()
        if norm:
            out.append(norm)
    return out


def _model(root):
    train = pd.read_parquet(f"{root}/training_text.parquet")
    counts = Counter(t for line in train.value for t in _tokens(line))
    words = pd.read_parquet(f"{root}/word_list.parquet").word
    model = dict(counts)
    for w in words:
        w = w.strip().lower()
        if re.fullmatch("[a-z]+", w) and w not in model:
            model[w] = 1
    return model


@functools.cache
def _cleaner(root):
    model, cache = _model(root), {}

    def clean(tok):
        if tok not in cache:
            c = tok
            if tok not in model and 3 <= len(tok) <= 30:
                cands = [w for w in model if abs(len(w) - len(tok)) <= 1 and _one_edit(tok, w)]
                if cands:
                    c = min(cands, key=lambda w: (-model[w], w))
            cache[tok] = porter_plain.stem(c)
        return cache[tok]
    return clean


def _idf(tfs: list[Counter]) -> dict:
    m = len(tfs)
    df = Counter(t for c in tfs for t in c)
    return {t: (math.log((m + 1) / (d + 1)) if d >= 2 else 0.0) for t, d in df.items()}


def _unit(c: Counter, idf: dict) -> dict:
    v = {t: n * idf[t] for t, n in c.items() if n * idf[t] > 0}
    norm = math.sqrt(sum(x * x for x in v.values()))
    return {t: x / norm for t, x in v.items()} if norm > 0 else {}


def _cos(a: dict, b: dict) -> float:
    return round(sum(x * b.get(t, 0.0) for t, x in a.items()), 6)


def _restaurants(root):
    biz = pd.read_parquet(f"{root}/businesses.parquet")
    return set(biz[(biz.is_open == 1) & biz.categories.fillna("").str.contains("Restaurant", regex=False)].business_id)


def _sides(root, lo, min_reviews, hidden=()):
    """Current reviews without ``hidden`` ones, and clean term counts of qualifying users and restaurants."""
    rev = pd.read_parquet(f"{root}/reviews.parquet")
    rev = rev[rev.review_id.notna()].sort_values("ingested_at").groupby("review_id").tail(1)
    rev = rev[~rev.review_id.isin(hidden)].copy()
    rev["v"] = rev.stars.map(_num)
    pos = rev[(rev.v > 3) & rev.user_id.notna()]
    users = pos.groupby("user_id").size()
    users = set(users[users >= lo].index)
    rest = _restaurants(root)
    rr = rev[rev.business_id.isin(rest)]
    bc = rr.groupby("business_id").size()
    bsel = set(bc[bc >= min_reviews].index)
    clean = _cleaner(root)

    def tf_of(df, key, keys):
        tf = {k: Counter() for k in keys}
        for k, text in zip(df[key], df.text):
            if k in tf:
                tf[k].update(clean(t) for t in _tokens(text))
        return tf

    return rev, tf_of(pos, "user_id", users), tf_of(rr, "business_id", bsel)


def _pair_scores(utf, btf, scope):
    if scope == "side":
        uidf, bidf = _idf(list(utf.values())), _idf(list(btf.values()))
    else:
        uidf = bidf = _idf(list(utf.values()) + list(btf.values()))
    uv = {u: _unit(c, uidf) for u, c in utf.items()}
    bv = {b: _unit(c, bidf) for b, c in btf.items()}
    return {(u, b): s for u, a in uv.items() for b, v in bv.items() if (s := _cos(a, v)) > 0}


def _expected(root, lo, min_reviews, scope):
    _, utf, btf = _sides(root, lo, min_reviews)
    best = {}
    for (u, b), s in _pair_scores(utf, btf, scope).items():
        if u not in best or (-s, b) < (-best[u][1], best[u][0]):
            best[u] = (b, s)
    return best


@pytest.mark.parametrize("scope,query", [("side", "recommend_all_users"),
                                         ("joint", "recommend_joint_idf")])
def test_recommender_matches_brute_force(spark, scope, query):
    root = data("sf0.001")
    got = {r.user_id: (r.business_id, r.score)
           for r in getattr(catalog, query)(spark, root).collect()}
    expected = _expected(root, 3, 3, scope)
    assert got.keys() == expected.keys()
    for u, (b, s) in expected.items():
        assert got[u][0] == b, u
        assert got[u][1] == pytest.approx(s, abs=2e-6)


@pytest.fixture(scope="module")
def sides():
    return _sides(data("sf0.001"), 3, 3)


def _ranked(scores: dict, k: int) -> dict:
    per = {}
    for (a, b), s in scores.items():
        per.setdefault(a, []).append((-s, b))
    return {a: [(r + 1, b, -ns) for r, (ns, b) in enumerate(sorted(v)[:k])] for a, v in per.items()}


def _close(got: dict, expected: dict):
    assert got.keys() == expected.keys()
    for k in expected:
        g, e = got[k], expected[k]
        assert [x[:2] for x in g] == [x[:2] for x in e], k
        assert all(x[2] == pytest.approx(y[2], abs=2e-6) for x, y in zip(g, e))


def test_top_k_recommendations(spark, sides):
    _, utf, btf = sides
    expected = _ranked(_pair_scores(utf, btf, "side"), 5)
    got = {}
    for r in catalog.top_k_recommendations(spark, data("sf0.001")).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.business_id, r.score))
    _close({k: sorted(v) for k, v in got.items()}, expected)


def test_recommend_unseen(spark, sides):
    rev, utf, btf = sides
    seen = set(zip(rev.user_id, rev.business_id))
    scores = {k: s for k, s in _pair_scores(utf, btf, "side").items() if k not in seen}
    expected = {u: v[0][1:] for u, v in _ranked(scores, 1).items()}
    got = {r.user_id: (r.business_id, r.score)
           for r in catalog.recommend_unseen(spark, data("sf0.001")).collect()}
    assert got.keys() == expected.keys()
    assert all(got[u][0] == expected[u][0] for u in got)


def _self_scores(tfs: dict) -> dict:
    idf = _idf(list(tfs.values()))
    vec = {k: _unit(c, idf) for k, c in tfs.items()}
    return {(a, b): s for a in vec for b in vec if a != b and (s := _cos(vec[a], vec[b])) > 0}


def test_similar_businesses_and_users(spark, sides):
    _, utf, btf = sides
    for query, tfs, key in [("similar_businesses", btf, "business_id"), ("similar_users", utf, "user_id")]:
        expected = _ranked(_self_scores(tfs), 5)
        got = {}
        for r in getattr(catalog, query)(spark, data("sf0.001")).collect():
            got.setdefault(r[key], []).append((r["rank"], r.other_id, r.score))
        _close({k: sorted(v) for k, v in got.items()}, expected)


def test_business_vectors_and_index(spark, sides):
    _, _, btf = sides
    root = data("sf0.001")
    tf = {(r.business_id, r.term): r.tf for r in catalog.term_frequency(spark, root, 3).collect()}
    assert tf == {(b, t): n for b, c in btf.items() for t, n in c.items()}
    idf = _idf(list(btf.values()))
    got_idf = {r.term: r.idf for r in catalog.idf(spark, root, 3).collect()}
    assert got_idf.keys() == idf.keys()
    assert all(got_idf[t] == pytest.approx(idf[t]) for t in idf)
    weights = {(b, t): n * idf[t] for b, c in btf.items() for t, n in c.items() if n * idf[t] > 0}
    got_w = {(r.business_id, r.term): r.weight for r in catalog.tfidf(spark, root, 3).collect()}
    assert got_w.keys() == weights.keys()
    index = catalog.inverted_index(spark, root, 3).collect()
    assert sum(len(r.postings) for r in index) == len(weights)
    assert all([p.business_id for p in r.postings] == sorted(p.business_id for p in r.postings)
               for r in index)
    top = {}
    for (b, t), w in weights.items():
        top.setdefault(b, []).append((-round(w, 6), t))
    expected = {b: [(i + 1, t) for i, (_, t) in enumerate(sorted(v)[:10])] for b, v in top.items()}
    got = {}
    for r in catalog.top_terms_per_business(spark, root).collect():
        got.setdefault(r.business_id, []).append((r["rank"], r.term))
    assert {k: sorted(v) for k, v in got.items()} == expected
    df = Counter(t for c in btf.values() for t in c)
    kept = {t for _, t in sorted((-d, t) for t, d in df.items())[:1000]}
    reduced = {(r.business_id, r.term) for r in catalog.reduce_dimensions(spark, root).collect()}
    assert reduced == {k for k in weights if k[1] in kept}


def test_all_pairs_cover_both_sides(spark, sides):
    _, utf, btf = sides
    uidf, bidf = _idf(list(utf.values())), _idf(list(btf.values()))
    docs = {("user", u): _unit(c, uidf) for u, c in utf.items()}
    docs.update({("business", b): _unit(c, bidf) for b, c in btf.items()})
    keys = sorted(docs)
    expected = {(a, b): s for i, a in enumerate(keys) for b in keys[i + 1:]
                if (s := _cos(docs[a], docs[b])) > 0}
    rows = catalog.all_pairs_cosine(spark, data("sf0.001"), lo=3, hi=None, min_reviews=3).collect()
    got = {((r.left_side, r.left_id), (r.right_side, r.right_id)): r.score for r in rows}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=2e-6) for k in got)
    lists = catalog.neighbour_lists(spark, data("sf0.001"), lo=3, hi=None, min_reviews=3).collect()
    assert {(r.side, r.id): [(n.side, n.id) for n in r.neighbours] for r in lists} == {
        d: [o for _, o in sorted((-s, b if a == d else a) for (a, b), s in got.items() if d in (a, b))]
        for d in {d for pair in got for d in pair}}
    close = catalog.threshold_similarity(spark, data("sf0.001"), threshold=0.5, lo=3, hi=None, min_reviews=3).collect()
    assert close and {((r.left_side, r.left_id), (r.right_side, r.right_id)) for r in close} == {
        k for k, s in got.items() if s >= 0.5}
    high = {k for k, s in expected.items() if s >= 0.5}
    approx = catalog.approx_similar_pairs(spark, data("sf0.001"), threshold=0.5, lo=3, hi=None,
                                          min_reviews=3).collect()
    found = {((r.left_side, r.left_id), (r.right_side, r.right_id)): r.score for r in approx}
    assert high <= found.keys()
    assert all(abs(found[k] - expected[k]) <= 0.1 for k in found)


def test_user_business_block_of_all_pairs_equals_direct_scores(spark):
    from palate.operators.similarity import cross_side_pairs
    root = data("sf0.001")
    pairs = catalog.all_pairs_cosine(spark, root, lo=3, hi=None, min_reviews=3)
    block = {(r.user_id, r.business_id): r.score for r in cross_side_pairs(pairs).collect()}
    direct = {(r.user_id, r.business_id): r.score for r in
              catalog.user_business_cosine(spark, root, lo=3, hi=None, min_reviews=3).collect()}
    assert block.keys() == direct.keys() and len(block) > 0
    assert all(block[k] == pytest.approx(direct[k], abs=2e-6) for k in block)


def test_clean_reviews_match_plain_cleaning(spark):
    root = data("sf0.001")
    rev = pd.read_parquet(f"{root}/reviews.parquet")
    rev = rev[rev.review_id.notna()].sort_values("ingested_at").groupby("review_id").tail(1)
    clean = _cleaner(root)
    expected = {rid: " ".join(clean(t) for t in _tokens(text)) for rid, text in zip(rev.review_id, rev.text)}
    got = {r.review_id: r.text for r in catalog.clean_reviews(spark, root).collect()}
    assert got == expected


def test_hashed_terms(spark, sides):
    def hashed(tfs):
        out = {}
        for doc, counts in tfs.items():
            out[doc] = Counter()
            for term, n in counts.items():
                out[doc][int(murmur3_32([term.encode()])[0]) % (1 << 20)] += n
        return out

    _, utf, btf = sides
    expected = {u: v[0][1] for u, v in _ranked(_pair_scores(hashed(utf), hashed(btf), "side"), 1).items()}
    assert {r.user_id: r.business_id for r in catalog.recommend_hashed_terms(spark, data("sf0.001")).collect()} == expected


def test_user_profiles_join_positive_reviews(spark, sides):
    rev = sides[0]
    got = catalog.user_profiles(spark, data("sf0.001"), lo=3, hi=None, n=5).collect()
    assert len(got) == 5
    for r in got:
        texts = rev[(rev.user_id == r.user_id) & (rev.v > 3)].sort_values("review_id").text
        assert r.reviews == " ".join(t for t in texts if t)


def test_explanations_add_up_to_the_score(spark, sides):
    _, utf, btf = sides
    uidf, bidf = _idf(list(utf.values())), _idf(list(btf.values()))
    got = {}
    for r in catalog.explain_recommendations(spark, data("sf0.001"), k=10_000).collect():
        got.setdefault((r.user_id, r.business_id), {})[r.term] = r.contribution
    assert {u: b for u, b in got} == {u: b for u, (b, _) in _expected(data("sf0.001"), 3, 3, "side").items()}
    for (u, b), terms in got.items():
        a, v = _unit(utf[u], uidf), _unit(btf[b], bidf)
        expected = {t: round(x * v[t], 6) for t, x in a.items() if t in v and round(x * v[t], 6) > 0}
        assert terms == pytest.approx(expected, abs=2e-6)


def test_hidden_restaurants_are_ranked_without_their_reviews(spark):
    root = data("sf0.01")
    rev = _sides(root, 3, 3)[0]
    liked = rev[(rev.v > 3) & rev.user_id.notna() & rev.business_id.isin(_restaurants(root))].sort_values(["date", "review_id"])
    last = liked[liked.groupby("user_id").review_id.transform("size") >= 4].groupby("user_id").tail(1)
    remaining, utf, btf = _sides(root, 3, 3, set(last.review_id))
    ranks = _ranked(_pair_scores(utf, btf, "side"), 1 << 30)
    counts = remaining[remaining.business_id.isin(btf)].groupby("business_id").size()
    popular = {b: i + 1 for i, (_, b) in enumerate(sorted((-n, b) for b, n in counts.items()))}
    expected = {u: (b, next((r for r, o, _ in ranks.get(u, []) if o == b), None), popular.get(b))
                for u, b in zip(last.user_id, last.business_id)}
    got = catalog.evaluate_recommendations(spark, root)
    assert expected and {r.user_id: (r.business_id, r.text_rank, r.popular_rank) for r in got.collect()} == expected
    rates = {(r.ranking, r.top): r.share for r in hit_rates(got).collect()}
    assert rates["popular", 5] == pytest.approx(sum((p or 99) <= 5 for _, _, p in expected.values()) / len(expected))


def test_suggested_categories(spark):
    root = data("sf0.01")
    biz = pd.read_parquet(f"{root}/businesses.parquet")
    labels = {}
    for b, cats in zip(biz.business_id, biz.categories):
        labels.setdefault(b, set()).update(c.strip() for c in (cats or "").split(";") if c.strip())
    rev, _, _ = _sides(root, 3, 3)
    rev, clean = rev[rev.business_id.isin(labels)], _cleaner(root)
    tfs = {b: Counter(clean(t) for text in g.text for t in _tokens(text)) for b, g in rev.groupby("business_id") if len(g) >= 3}
    scores = {k: s for k, s in _self_scores(tfs).items() if not labels[k[0]] and labels[k[1]]}
    votes = Counter((b, label) for b, near in _ranked(scores, 5).items() for _, o, _ in near for label in labels[o])
    got = {(r.business_id, r.label): r.votes for r in catalog.suggest_categories(spark, root).collect()}
    assert got and got == {k: n for k, n in votes.items() if n >= 3}
