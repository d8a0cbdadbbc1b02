"""A hidden Markov language model over words.

States (languages, styles, kinds of text) follow each other by a transition
matrix and emit words.  Frequent words have an emission of their own; the
others are emitted as one of 256 classes by their last letters, and within a
class a word's share follows from its count.  Baum-Welch counts are summed over the
whole corpus; the forward recursion, scaled at every word, gives the exact
probability of a text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palate.llm.words import lower_words
from palate.session import materialize

END = b""  # closes every text; no word is empty
CLASSES = 256


def ending(word: bytes) -> int:
    """A word's class."""
    return crc32(word[-2:]) % CLASSES


def tokens(text: bytes | None) -> list[bytes]:
    return [*lower_words(text), END]


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """Columns word (binary), class, n over all texts, each closed by one end."""
    def counted(batches):
        def rows(counts: Counter) -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(map(ending, counts)), pa.int32()),
                                    pa.array(list(counts.values()), pa.int64())], names=["word", "class", "n"])

        counts = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(tokens(value))
                if len(counts) > 300_000:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return (docs.select(F.col(text).cast("binary")).mapInArrow(counted, "word binary, class int, n long")
            .groupBy("word", "class").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """The most frequent words and what all words add up to."""

    index: dict[bytes, int]  # by falling count, the end first
    counts: np.ndarray  # per word of ``index``
    classes: np.ndarray  # per word of ``index``
    symbols: int  # words up to here have emissions of their own
    class_sizes: np.ndarray  # per class: occurrences + distinct words + 1, without those words
    total: int
    distinct: int

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per word its place in ``index`` (-1: none) and its emission symbol."""
        places = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        symbols = np.where(places < self.symbols, places, self.symbols + self.classes[places])
        for i in np.flatnonzero(places < 0):
            symbols[i] = self.symbols + ending(words[i])
        return places, symbols


def vocabulary(counts: DataFrame, known: int, symbols: int) -> Vocabulary:
    """At most ``known`` of the most frequent words, of which the first ``symbols`` are emitted as themselves."""
    sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    # Words by size of count, 64 steps to a doubling: a short table that tells from which count on words fit.
    size = F.floor(F.log2("n") * 64)
    steps = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).toPandas()
    fitting = steps["size"][steps["count"].cumsum() <= known]
    top = (counts.where((size >= int(fitting.min() if len(fitting) else 1 << 31)) | (F.length("word") == 0)).toPandas()
           .sort_values(["n", "word"], ascending=[False, True]))
    is_end = top["word"].map(len) == 0
    top = pd.concat([top[is_end], top[~is_end]])
    words = [bytes(w) for w in top["word"]] or [END]
    n = top["n"].to_numpy(np.int64) if len(top) else np.zeros(1, np.int64)
    sizes = np.ones(CLASSES)
    np.add.at(sizes, sums["class"].to_numpy(int), (sums["n"] + sums["words"]).to_numpy(float))
    own = top.head(symbols)
    np.add.at(sizes, own["class"].to_numpy(int), -(own["n"] + 1).to_numpy(float))
    return Vocabulary({w: i for i, w in enumerate(words)}, n, np.array(list(map(ending, words))), min(symbols, len(words)), sizes, int(sums["n"].sum()), int(sums["words"].sum()))


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each symbol by state."""

    start: np.ndarray
    steps: np.ndarray
    emits: np.ndarray  # symbols x states

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log of each symbol sequence's probability, by the scaled forward recursion."""
        lengths = np.array([len(t) for t in texts], int)
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([texts[i] for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
        still = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")  # texts longer than t
        found = np.zeros(len(texts))
        state = np.repeat(self.start[None], len(texts), 0)
        for t, active in enumerate(still):
            state = (state[:active] @ self.steps if t else state) * self.emits[flat[starts[:active] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            found[:active] += np.log(scale)
        out = np.empty(len(texts))
        out[order] = found
        return out


def expected_counts(model: Model, texts: list[np.ndarray], block_tokens: int = 400_000) -> np.ndarray:
    """Baum-Welch counts: rows per symbol, then per state for transitions, then one for starts.

    Texts are whole and worked on side by side, the longest first, so those
    that still last at a step come first.  The steps are cut into blocks of about ``block_tokens``
    symbols, of which one is in memory at a time: a first pass keeps the states between
    blocks, and the blocks are then worked on from the last to the first.
    """
    states, symbols = len(model.start), len(model.emits)
    lengths = np.array([len(t) for t in texts], int)
    order = np.argsort(-lengths, kind="stable")
    by_text = np.concatenate([texts[i] for i in order])
    ranks = np.repeat(np.arange(len(texts)), lengths[order])
    steps = np.arange(len(by_text)) - (np.cumsum(lengths[order]) - lengths[order])[ranks]
    active = np.bincount(steps)  # texts that last at each step
    offsets = np.concatenate([[0], np.cumsum(active)])
    seen = np.empty_like(by_text)
    seen[offsets[steps] + ranks] = by_text
    del by_text, ranks, steps
    cuts = [*np.unique(offsets[:-1] // block_tokens, return_index=True)[1].tolist(), len(active)]

    def forward(first: int, last: int, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after each symbol, and its emissions over its scale; ``state`` holds those one step earlier."""
        emits = model.emits[seen[offsets[first]:offsets[last]]]
        found = np.empty_like(emits)
        for t in range(first, last):
            here = slice(offsets[t] - offsets[first], offsets[t + 1] - offsets[first])
            state = (state[:active[t]] @ model.steps if t else model.start) * emits[here]
            scale = state.sum(axis=1, keepdims=True)
            emits[here] /= scale
            state = np.divide(state, scale, out=found[here])
        return found, emits

    before = [np.zeros((0, states))]  # the states that each block starts from
    for first, last in zip(cuts[:-2], cuts[1:-1]):
        before.append(forward(first, last, before[-1])[0][-active[last - 1]:].copy())
    total, after = np.zeros((symbols + states + 1, states)), np.ones((0, states))
    for first, last, state in reversed(list(zip(cuts, cuts[1:], before))):
        found, ahead = forward(first, last, state)
        for t in reversed(range(first, last)):
            here = slice(offsets[t] - offsets[first], offsets[t + 1] - offsets[first])
            ahead[here][:len(after)] *= after  # texts that end here have nothing after them
            after = ahead[here] @ model.steps.T
        # A symbol's text was one step earlier at the same rank, so as many places earlier as texts lasted then.
        here = np.arange(len(ahead))[active[0] if first == 0 else 0:]
        earlier = np.concatenate([[0], active])[np.repeat(np.arange(first, last), active[first:last])[here]]
        previous = np.concatenate([state, found])[here - earlier + len(state)]
        total[symbols:-1] += previous.T @ ahead[here]
        shares = np.empty_like(ahead)
        shares[here] = previous @ model.steps * ahead[here]
        if first == 0:
            shares[:active[0]] = model.start * ahead[:active[0]]
            total[-1] = shares[:active[0]].sum(axis=0)
        symbol = seen[offsets[first]:offsets[last]]
        for k in range(states):
            total[:symbols, k] += np.bincount(symbol, shares[:, k], symbols)
    total[symbols:-1] *= model.steps
    return total


def maximise(counts: np.ndarray, states: int, smoothing: float = 0.5) -> Model:
    """The model that fits expected counts best.

    Emissions are smoothed towards the symbol's share over all states, so
    none is zero.
    """
    emits, steps, start = counts[:-states - 1], counts[-states - 1:-1] + 1.0, counts[-1] + 1.0
    overall = (emits.sum(axis=1) + smoothing) / (emits.sum() + smoothing * len(emits))
    emits = emits + 50 * smoothing * overall[:, None]
    return Model(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def in_batches(texts: Iterable[np.ndarray], most: int = 2_000_000) -> Iterator[list[np.ndarray]]:
    """Texts in groups of about ``most`` symbols, which bounds the memory they take; an array costs as much as some symbols."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + 8
        if size > most:
            yield held
            held, size = [], 0
    if held:
        yield held


def first_model(texts: list[np.ndarray], symbols: int, states: int, rounds: int) -> Model:
    """Train on a few texts from a random start in which each text leans to one state.

    Emissions are also shaken, so states differ even with fewer texts than states.
    """
    rng = np.random.default_rng(11)
    counts = np.zeros((symbols + states + 1, states))
    for text in texts:
        np.add.at(counts[:, rng.integers(states)], text, 1)
    counts[symbols:symbols + states] = np.eye(states) * 50 * max(len(texts), 1)
    model = maximise(counts, states)
    emits = model.emits * rng.uniform(0.5, 1.5, model.emits.shape)
    model.emits = emits / emits.sum(axis=0)
    for _ in range(rounds if texts else 0):
        model = maximise(sum(expected_counts(model, some) for some in in_batches(texts)), states)
    return model


def sample_texts(docs: DataFrame, key: str, text: str, portion: float, most: int = 20_000) -> list[bytes]:
    """About ``portion`` of the texts; of one over ``most`` characters, a stretch of that length at a hashed position."""
    chosen = docs.where(F.pmod(F.xxhash64(key, text), F.lit(1 << 30)) < portion * (1 << 30))
    value = F.col(text).cast("string")
    start = F.pmod(F.xxhash64(F.lit(most), key, text), F.greatest(F.length(value) - most + 1, F.lit(1))).cast("int") + 1
    rows = chosen.select(F.substring(value, start, F.lit(most)).cast("binary").alias("text")).toPandas()["text"]
    return [bytes(t) for t in rows if t is not None]


def unpacked(shared) -> tuple[Vocabulary, Model]:
    """What ``share`` broadcast; plain values travel, as workers may lack this package."""
    words, model = shared.value
    return Vocabulary(**words), Model(**model)


def share(docs: DataFrame, words: Vocabulary, model: Model):
    return docs.sparkSession.sparkContext.broadcast((vars(words), vars(model)))


def corpus_counts(docs: DataFrame, text: str, shared, states: int) -> np.ndarray:
    """Baum-Welch counts summed over all texts; ``shared`` broadcasts the vocabulary and the model."""
    def counted(batches):
        words, model = unpacked(shared)
        total = np.zeros((len(model.emits) + states + 1, states))
        texts = (words.encode(tokens(value))[1] for batch in batches for value in batch.column(0).to_pylist())
        for some in in_batches(texts):
            total += expected_counts(model, some)
        some = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(some, pa.int32()), *map(pa.array, total[some].T)], names=["row", *columns])

    columns = [f"s{k}" for k in range(states)]
    sums = (docs.select(F.col(text).cast("binary")).mapInArrow(counted, "row int, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("row").toPandas())
    words, model = unpacked(shared)
    total = np.zeros((len(model.emits) + states + 1, states))
    total[sums["row"].to_numpy(int)] = sums[columns].to_numpy()
    return total


def score_texts(docs: DataFrame, is_training: Column, key: str = "doc_id", text: str = "text", states: int = 8,
                known: int = 200_000, symbols: int = 16_384, passes: int = 2, sample_rows: int = 1000) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the rows where ``is_training`` holds.

    One row per input row: ``key``, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (each word on its own, counts plus
    one) and score (the hidden Markov model).  Words are split at ASCII white
    space, A-Z lower-cased, and an end closes every text, so null and empty
    texts have one token.  Word counts and ``passes`` rounds of training cover all
    training rows; only the first guess comes from about ``sample_rows`` of them,
    or a stretch of each that is long.  Counts of the ``known`` most frequent words travel with the
    tasks; those of all others are joined.
    """
    training = docs.where(is_training)
    counts = materialize(count_words(training, text))
    words = vocabulary(counts, known, symbols)
    portion = min(1.0, sample_rows / max(int(words.counts[0]), 1))  # each text has one end
    sample = sample_texts(training, key, text, portion)
    model = first_model([words.encode(tokens(t))[1] for t in sample], words.symbols + CLASSES, states, 15)
    for _ in range(passes):
        model = maximise(corpus_counts(training, text, share(docs, words, model), states), states)
    shared = share(docs, words, model)

    def scored(batches):
        words, model = unpacked(shared)
        logs, class_logs = np.log10(words.counts + 1.0), np.log10(words.class_sizes)
        for batch in batches:
            texts, out, rare = [], [], []
            for value in batch.column(1).to_pylist():
                found = tokens(value)
                places, seen = words.encode(found)
                texts.append(seen)
                other = places < 0
                shares = logs[places[~other]].sum()
                within = logs[places[places >= words.symbols]].sum() - class_logs[seen[seen >= words.symbols] - words.symbols].sum()
                out.append((len(found), int((~other).sum()), shares, within))
                rare.append(list(Counter(found[i] for i in np.flatnonzero(other)).items()))
            sizes, seen, shares, within = map(np.array, zip(*out)) if out else [np.zeros(0)] * 4
            likely = model.log_likelihood(texts) / np.log(10) if texts else np.zeros(0)
            yield pa.record_batch([batch.column(0), *map(pa.array, (sizes.astype(int), seen.astype(int), shares.astype(float), within + likely)),
                                   pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))],
                                  names=[key, "n_tokens", "seen", "shares", "likely", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    partly = materialize(docs.select(key, F.col(text).cast("binary")).mapInArrow(
        scored, f"`{key}` {kind}, n_tokens long, seen long, shares double, likely double, rare array<struct<word: binary, times: bigint>>")
        .withColumn("_row", F.monotonically_increasing_id()))
    rare = (partly.select("_row", F.inline("rare")).join(counts.select("word", "n"), "word", "left").groupBy("_row")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more_seen"),
                 F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return partly.drop("rare").join(rare, "_row", "left").select(
        key, "n_tokens", (F.col("seen") + F.coalesce("more_seen", F.lit(0))).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("shares") + more - F.col("n_tokens") * float(np.log10(words.total + words.distinct + 1))).alias("base_score"),
        (F.col("likely") + more).alias("score"))
