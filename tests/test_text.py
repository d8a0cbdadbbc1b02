"""Text cleaning: normalisation, spelling correction and stemming."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from palate.functions.porter import porter_stem
from palate.functions.text import normalized_tokens, parse_number, word_pieces
from palate.operators import text
from tests import porter_plain
from tests.conftest import data

PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled",
    "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl",
    "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss",
    "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "running": "run", "generalizations": "gener",
    "oscillators": "oscil", "controll": "control", "roll": "roll", "a": "a", "by": "by",
}


def test_porter_paper_examples(spark):
    df = spark.createDataFrame([(w,) for w in PAPER_EXAMPLES], "word string")
    got = {r.word: r.s for r in df.select("word", porter_stem("word").alias("s")).collect()}
    assert got == PAPER_EXAMPLES


def test_porter_matches_plain_version_on_vocabulary(spark):
    words = sorted({w.strip().lower() for w in
                    pq.read_table(data("sf0.01") + "/word_list.parquet").column("word").to_pylist()
                    if w and w.strip().isalpha() and w.strip().isascii()})
    words += ["yyy", "syzygy", "queueing", "agreeing", "hopefulness", "ability", "abli"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.s for r in df.select("word", porter_stem("word").alias("s")).collect()}
    wrong = {w: (got[w], porter_plain.stem(w)) for w in words
             if got[w] != porter_plain.stem(w)}
    assert not wrong, list(wrong.items())[:10]


def test_normalised_tokens(spark):
    df = spark.createDataFrame([("Café, GREAT!! 123 don't \t😀\r\nok",)], "t string")
    assert df.select(normalized_tokens("t").alias("x")).first().x == ["caf", "great", "dont", "ok"]


def test_word_pieces_keep_case_and_split_on_non_word(spark):
    df = spark.createDataFrame([('"Hi, hi café!',)], "t string")
    assert df.select(word_pieces("t").alias("x")).first().x == ["Hi", "hi", "caf"]


@pytest.mark.parametrize("raw,expected", [("3", 3.0), (" 5 ", 5.0), ("4.0", 4.0), ("3.5", 3.5),
                                          ("n/a", None), ("", None), (None, None), ("5d", None)])
def test_parse_number(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(parse_number("s").alias("v")).first().v == expected


def test_spell_correction_hand_cases(spark):
    model = spark.createDataFrame([("pizza", 5), ("pasta", 3), ("past", 9)], "word string, freq long")
    tokens = spark.createDataFrame([(t,) for t in ["pizzza", "psata", "pasta", "zzzz", "ab",
                                                   "pastaa", "pzza"]], "token string")
    got = {r.token: r.corrected for r in text.spell_corrections(tokens, model).collect()}
    assert got == {"pizzza": "pizza", "psata": "pasta", "pasta": "pasta", "zzzz": "zzzz",
                   "ab": "ab", "pastaa": "pasta", "pzza": "pizza"}


def _one_edit(a: str, b: str) -> bool:
    if a == b:
        return False
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        if len(diff) == 1:
            return True
        return (len(diff) == 2 and diff[1] == diff[0] + 1
                and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]])
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def test_spell_correction_matches_brute_force(spark):
    root = data("sf0.001")
    from palate.sources.tables import read_table
    model = text.spell_model(read_table(spark, root, "training_text"),
                             read_table(spark, root, "word_list"))
    reviews = read_table(spark, root, "reviews")
    tokens = text.normalize_tokens(reviews.select("review_id", "text"))
    got = {r.token: r.corrected for r in text.spell_corrections(tokens, model).collect()}
    freq = {r.word: r.freq for r in model.collect()}
    for token, corrected in got.items():
        if token in freq or not 3 <= len(token) <= 30:
            assert corrected == token
            continue
        cands = [w for w in freq if _one_edit(token, w)]
        expected = min(cands, key=lambda w: (-freq[w], w)) if cands else token
        assert corrected == expected, token
