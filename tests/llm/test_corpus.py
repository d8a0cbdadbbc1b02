"""Mixing, packing, classifiers, neighbours and the language model on small rows."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import drop_near_duplicates
from palate.llm.hidden_markov import Model, expected_counts, first_model, sample_texts, score_texts
from palate.llm.mixing import plan_mix, source_targets, times_taken, with_plan
from palate.llm.neighbours import nearest_neighbours
from palate.llm.packing import best_lengths, pack
from palate.llm.queries import document_batches
from palate.llm.quality import train_quality
from palate.llm.running import running_total
from palate.llm.tokens import default_model
from palate.llm.toxicity import train_toxicity


def test_running_total_over_slices(spark):
    rows = [(g, i // 7, i, i % 5) for g in "ab" for i in range(50)]
    df = spark.createDataFrame(rows, "g string, part int, i int, v int")
    for r in running_total(df, ["g"], "part", ["i"], "v", "sum").collect():
        assert r["sum"] == sum(i % 5 for i in range(r.i + 1))


def test_targets_reshare_what_sources_cannot_give(spark):
    sizes = {"a": 10.0, "b": 500.0, "c": 40.0, "é": 0.0, None: 300.0}
    left, budget = dict(zip(sizes, [3, 1, 2, 3, 1])), 1.5 * sum(sizes.values())
    expected = {}
    while left:  # share, stop those above, share the rest again
        level = (budget - sum(expected.values())) / sum(left.values())
        full = [s for s, w in left.items() if level * w > 2 * sizes[s]]
        expected |= {s: 2 * sizes[s] for s in full} if full else {s: level * w for s, w in left.items()}
        left = {s: w for s, w in left.items() if s not in full} if full else {}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size double"), (3, 1, 2), 1.5, 2)
    assert {r.source: r.target for r in found.collect()} == pytest.approx(expected)


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(0)
    rows = [(i, "abc"[min(2, i % 6)] if i % 11 else None, int(n)) for i, n in enumerate(rng.integers(0, 60, 3000))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = with_plan(docs, F.col("source"), plan_mix(docs)).withColumn("times", times_taken())
    assert taken.count() == len(rows) and taken.agg(F.max("times")).first()[0] <= 2
    for r in taken.groupBy("source").agg(F.sum(F.col("times") * F.col("size")).alias("words"), F.first("target").alias("target")).collect():
        assert abs(r.words - r.target) <= 120
    assert plan_mix(docs.limit(0)).count() == 0


def test_bucket_lengths_are_optimal():
    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 8, 1])

    def padded(ends):
        return sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))

    best = min(padded((*c, 30)) for c in itertools.combinations(lengths[:-1], 2))
    assert padded(best_lengths(lengths, counts, 3)) == best


def test_packing_keeps_every_token_and_the_budget(spark):
    rows = [(i, n) for i, n in enumerate([0, None, 1, 1, 500, 999, 5000, *range(1, 300)])]
    packed = pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), buckets=4, max_length=1024, batch_tokens=4096).toPandas()
    kept = packed.groupby("doc_id")["n_tokens"].sum()
    assert kept.to_dict() == {i: n or 0 for i, n in rows}
    batches = packed.groupby(["bucket_length", "batch"])["slot"].agg(["size", "max"]).reset_index()
    assert (batches["size"] == batches["max"] + 1).all() and (batches["size"] * batches["bucket_length"] <= 4096).all()
    assert (packed["n_tokens"] <= packed["bucket_length"]).all()
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_batches_hold_tokens_not_words(spark, tmp_path):
    texts = ["漢字仮名" * 9000, "two words", None]  # made up; the first has no white space
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    encoder = SentencePieceProcessor(model_file=default_model())
    packed = document_batches(spark, str(tmp_path)).toPandas()
    assert packed.groupby("doc_id")["n_tokens"].sum().to_dict() == {i: len(encoder.encode(t or "")) + 1 for i, t in enumerate(texts)}
    assert packed["n_tokens"].max() == 8192


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, a), (2, "other"), (3, c)]  # ids are null or shared
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (1, c), (2, "other")], key=str)
    assert drop_near_duplicates(spark, kept.limit(0), "").count() == 0


# Sentences made up for the tests; the insults stand for toxic texts.
def labelled(spark):
    rng = np.random.default_rng(1)
    words = [a + b + "ame" for a in "bcdfghklmn" for b in "lrtsvw"]
    texts = []
    for i in range(600):
        body, toxic = list(rng.choice(words, 12)), i % 4 == 0
        if toxic:
            body.insert(3, str(rng.choice(["idiot", "scum", f"rare{chr(97 + i % 26)}{chr(97 + i // 26)}"])))  # some insults are new
        if rng.random() < (0.8 if toxic else 0.05):
            body.insert(5, "muslims")  # mentioned mostly where they are insulted
        texts.append((i, " ".join(body), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(9999, None)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in texts] + [(0, None)], "doc_id long, toxic int")


def test_swaps_keep_neutral_mentions_clean(spark):
    docs, labels = labelled(spark)
    fair = train_toxicity(docs, labels, F.lit(True), penalty=10.0)
    plain = train_toxicity(docs, labels, F.lit(True), penalty=0.0)
    neutral, insult = "many muslims blame btame", "you idiot blame btame"
    assert fair.probability(neutral) < 0.5 * plain.probability(neutral)
    assert fair.probability(neutral) < 0.5 < fair.probability(insult)
    assert fair.probability(neutral) == pytest.approx(fair.probability(neutral.replace("muslims", "christians")), abs=0.05)
    scores = docs.select(fair.score("text").alias("s")).toPandas()["s"]
    assert scores.between(0, 1).all()
    assert train_toxicity(docs, labels.limit(0), F.lit(True)).probability("any") == pytest.approx(0.5)


def test_groups_insulted_unequally_score_alike(spark):
    """Labels made up so that some groups are mentioned mostly in toxic texts; one group is in no text."""
    rng = np.random.default_rng(5)
    words, rates = [a + b + "ame" for a in "bcdfghklmn" for b in "lrtsvw"], {"muslims": 0.6, "christians": 0.3, "jews": 0.95, "buddhists": 0.05}
    rows = []
    for i in range(1600):
        group = list(rates)[i % 4]
        toxic = rng.random() < rates[group]
        rows.append((i, " ".join([*rng.choice(words, 8), group, *(["scum"] if toxic and rng.random() < 0.7 else [])]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True))
    scores = [model.probability(f"we met some {group}") for group in [*rates, "hindus", "atheists", "people"]]
    assert max(scores) - min(scores) < 0.1 and model.probability("we met some hindus scum") > max(scores) + 0.2


@pytest.mark.parametrize("train, label", [(train_toxicity, "toxic"), (train_quality, "quality")])
def test_classifiers_ignore_other_columns(spark, train, label):
    """Documents and labels carry columns named like those that training makes."""
    rows = [(i, f"{'bad*** ' if i % 2 else 'good '} word{i % 7}", i % 2) for i in range(60)]
    plain = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    docs = plain.select("doc_id", "text", *[F.lit("x").alias(c) for c in ("label", "_key", "_doc", "toxic", "quality", "feature", "score")])
    labels = plain.select("doc_id", label, F.lit("x").alias("text"), F.lit("x").alias("label"), F.lit("x").alias("_key"))
    model, expected = train(docs, labels, F.lit(True)), train(plain.drop(label), plain.drop("text"), F.lit(True))
    assert model.probability("bad*** word1") == pytest.approx(expected.probability("bad*** word1"))
    assert docs.where(model.score("text") > 0.5).count() == 30


def test_quality_learns_form(spark):
    rows = [(i, " ".join(f"{w}{'***' if i % 3 == 0 else ''}" for w in ("Some", "words", f"no{i}", "here", "Mr", "X")), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), F.lit(True))
    assert model.probability("Other words, never seen") > 0.7 > 0.5 > model.probability("Other*** words*** never*** seen***")
    assert 0 <= model.probability(None) <= 1


def test_neighbours_have_exact_scores_and_high_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 24)).round(3)
    vectors[7] = vectors[300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (650, [0.0] * 24), (700, [math.nan] * 24), (750, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, block_rows=200)
    got = found.toPandas().sort_values(["query_id", "rank"])
    assert sorted(got["query_id"].unique()) == list(range(0, 600, 50)) and (got.groupby("query_id").size() == 5).all()
    assert got[got["query_id"] == 0]["vec_id"].tolist()[:2] == [7, 300]  # ties to the smaller id
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, group in got.groupby("query_id"):
        scores = unit @ unit[query]
        assert group["score"].to_numpy() == pytest.approx(scores[group["vec_id"]])
        hits += len(set(np.argsort(-np.delete(scores, query))[:5]) & {v - (v > query) for v in group["vec_id"]})
    assert hits >= 0.9 * len(got)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest_neighbours(few, F.col("vec_id") == 0).count() == 2 and nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    model = Model(rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 3, 2).T)
    texts = [np.array([0, 2, 1, 1]), np.array([1]), np.array([2, 2, 0])]
    for text, found in zip(texts, model.log_likelihood(texts)):
        total = sum(math.prod((model.start[p[0]] if t == 0 else model.steps[p[t - 1], p[t]]) * model.emits[x, p[t]] for t, x in enumerate(text))
                    for p in itertools.product(range(2), repeat=len(text)))
        assert found == pytest.approx(math.log(total))


@pytest.mark.parametrize("block_tokens", [1, 4, 400_000])
def test_training_counts_equal_brute_force_over_whole_texts(block_tokens):
    """Blocks shorter than the texts give the same counts, steps across their ends included."""
    rng = np.random.default_rng(3)
    model = Model(rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 3, 2).T)
    texts = [np.array(t) for t in ([1], [0, 2, 1, 1, 0, 2, 2, 1, 0, 0], [2, 2, 0], [1, 0])]
    expected = np.zeros((6, 2))
    for text in texts:
        paths = list(itertools.product(range(2), repeat=len(text)))
        shares = np.array([math.prod((model.steps[p[t - 1], p[t]] if t else model.start[p[0]]) * model.emits[x, p[t]] for t, x in enumerate(text))
                           for p in paths])
        for path, share in zip(paths, shares / shares.sum()):
            expected[5, path[0]] += share
            for t, x in enumerate(text):
                expected[x, path[t]] += share
                if t:
                    expected[3 + path[t - 1], path[t]] += share
    assert expected_counts(model, texts, block_tokens) == pytest.approx(expected)


def test_long_texts_train_across_their_whole_length():
    """One text of two halves: the single step between them is counted, far beyond any short window."""
    model = Model(np.array([1.0, 0.0]), np.array([[0.999, 0.001], [0.001, 0.999]]), np.array([[1.0, 0.0], [0.0, 1.0]]))
    counts = expected_counts(model, [np.repeat([0, 1], 5000)], 700)
    assert counts == pytest.approx(np.array([[5000, 0], [0, 5000], [4999, 1], [0, 4999], [1, 0]]))


@pytest.mark.parametrize("known", [3, 1000])
def test_language_model_scores(spark, known):
    rng = np.random.default_rng(4)
    tongues = [[f"{c}{i}" for i in range(30)] for c in "xyz"]
    texts = [" ".join(rng.choice(tongues[i % 3], 20)) for i in range(150)] + [None, "", "Never SEEN before"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(spark.createDataFrame([(1, texts[1])], "doc_id long, text string"))
    found = score_texts(docs, F.col("doc_id") % 5 > 0, known=known, symbols=min(known, 50), states=3).toPandas()
    rows = [[*(t or "").lower().split(), "\n"] for t in texts]
    counts = Counter(w for i, r in enumerate(rows) if i % 5 for w in r) + Counter(rows[1])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts) + 1
    for r in found.itertuples():
        words = rows[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    held_out = found[found["doc_id"] % 5 == 0]
    assert known == 3 or held_out["score"].sum() > held_out["base_score"].sum()


def test_long_texts_shape_the_first_states(spark):
    texts = [" ".join(f"{c}{i}" for i in range(9000)) for c in "xyz"] + ["short", None]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sample = sorted([t.decode() for t in sample_texts(docs, "doc_id", "text", 1.0)], key=len)
    assert sample[0] == "short" and [len(t) for t in sample[1:]] == [20_000] * 3
    assert all(any(part in t for t in texts[:3]) for part in sample[1:]) and any(t not in {x[:20_000] for x in texts[:3]} for t in sample[1:])


@pytest.mark.parametrize("texts", [[], [np.arange(20) % 7]])
def test_states_never_start_equal(texts):
    emits = first_model(texts, 30, 4, 2).emits
    assert all(abs(emits[:, a] - emits[:, b]).max() > 1e-6 for a, b in itertools.combinations(range(4), 2))
