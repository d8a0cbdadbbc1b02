"""Token counts, fingerprints, sketches and main text against plain versions on small rows."""

import hashlib
import os
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from palate.llm.main_text import extract_main_text, main_text
from palate.llm.simhash import fingerprint, near_duplicates
from palate.llm.sketches import compare_with_next, containment, distinct_shingles, merge_sketches, resemblance, sketch, sketch_texts
from palate.llm.tokens import PieceCounter, by_size, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Odd texts made up for these tests.
ODD = [None, "", " ", "  two  spaces ", "one", "tab\tand\nline", "▁ sign ▁▁x", "<s> not special </s>", "naïve Ünïcödé 漢字 🙂", "a " * 50_000, "x" * 30_000]
DOCS = "doc_id long, text string, n_tokens string, fingerprint string"


def docs(spark, texts):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)


def test_token_counts_equal_the_library(spark):
    rows = count_tokens(docs(spark, ODD), MODEL).orderBy("doc_id").collect()
    encoder = SentencePieceProcessor(model_file=MODEL)
    assert [r.n_tokens for r in rows] == [len(encoder.encode(t or "")) for t in ODD]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD]
    assert [r.over_limit for r in rows] == [r.n_tokens > 4096 for r in rows]
    assert count_tokens(docs(spark, []), MODEL).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.text(alphabet=" ▁ab.\n\té漢", max_size=40))
def test_cutting_never_changes_a_count(text):
    counter = PieceCounter(open(MODEL, "rb").read())
    total = sum(n for _, parts in by_size([text], 5) for n in counter.counts(parts))
    assert total == len(counter.encoder.encode(text))


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def test_near_duplicates_equal_brute_force(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [*ODD, base, base, *(base.replace(f"w{i} ", f"v{i} ") for i in range(0, 400, 9)), "ONE", "other words here", "other words"]
    prints = [plain_fingerprint(t) for t in texts]
    assert prints == [fingerprint(t.encode() if t else None, 3) % (1 << 64) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            smallest[i] = min(smallest[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    rows = near_duplicates(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == smallest
    assert len(set(smallest)) < len(set(prints))  # some texts link without being equal
    assert near_duplicates(docs(spark, [])).count() == 0


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_sets():
    a, b = (" ".join(f"w{i}" for i in r) for r in (range(0, 9000), range(3000, 12_000)))
    x, y = sketch(a, 1024), sketch(b, 1024)
    assert resemblance(x, y, 1024) == pytest.approx(len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)), abs=0.06)
    assert containment(x, y, 1024) == pytest.approx(2 / 3, abs=0.08)
    assert distinct_shingles(x, 1024) == pytest.approx(8996, rel=0.1)
    assert resemblance(sketch("a b c", 8), sketch("A b  c", 8), 8) == 1


def test_merged_sketches_equal_the_sketch_of_all_shingles(spark):
    texts = [" ".join(f"w{i}" for i in range(n, n + 60)) for n in range(0, 300, 20)] + ["", None]
    parts = sketch_texts(docs(spark, texts), k=16)
    merged = merge_sketches(parts.selectExpr("doc_id % 2 as half", "sketch"), "half", k=16).collect()
    for row in merged:
        everything = sorted({h for i, t in enumerate(texts) if i % 2 == row.half for h in sketch(t, 10_000).tolist()})
        assert row.sketch == everything[:16]


def test_edited_copies_take_from_the_next_document(spark):
    texts = ODD + [f"text {i} " * i for i in range(40)]
    following = [texts[i - 1] or "" for i in range(len(texts))]
    rows = compare_with_next(docs(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text, after in zip(rows, texts, following):
        text = text or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_next == resemblance(sketch(text), sketch(after), 128)
    alone = compare_with_next(docs(spark, ["only this one"])).first()
    assert alone.near_next == 1 and compare_with_next(docs(spark, [])).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=/>Home, sweet</a></ul></nav>
<div class="cookie-notice">We use cookies, always.</div>%s<aside>More, elsewhere.</aside><div id="comments"><p>First, ever!</p></div>
<form><p>Sign up, now.</p></form><script>if (a<b) "</p>";</script><footer>&copy; us</footer>"""


@pytest.mark.parametrize("article, expected", [
    ("<article><h1>Head &amp;  tail</h1><p><b>One,\n two.<br><p>Three&nbsp;four.</p></article>", "Head & tail\nOne, two.\nThree four."),
    ("<div class=story><h2>Title</h2><p>A long sentence, with much to say, and more.<p>Another one, just as long, follows it.</div>",
     "Title\nA long sentence, with much to say, and more.\nAnother one, just as long, follows it."),
    ("", ""),
])
def test_main_text(article, expected):
    assert main_text(PAGE % article) == expected


# Page texts made up for these tests.
STORY = "".join(f"<p>Paragraph {i} tells, at some length, what happened next; and it ends here, as the others do.</p>" for i in range(4))


def test_tag_paths_decide_inside_and_outside_articles():
    cards = "".join(f"<article class=card><h3><a href=/{i}>Card {i}</a></h3><p>A teaser.</p></article>" for i in range(6))
    found = main_text(f"<body><div class=cards>{cards}</div><div class=story>{STORY}</div></body>")
    assert found.count("Paragraph") == 4 and "teaser" not in found
    found = main_text(f"<article><h1>Title</h1>{STORY}<div class=x7><p>Buy now!</p></div>{STORY}<ul><li>Point</ul></article>")
    assert found.startswith("Title") and found.count("Paragraph") == 8 and found.endswith("Point") and "Buy" not in found


@pytest.mark.parametrize("inner", [f"<article>{STORY}</article>", f"<div class=story>{STORY}</div>", "<article><p>Short.</p></article>"])
def test_names_on_wrappers_do_not_empty_a_page(inner):
    comments = "<div class=comments>" + "<p>I read this, and I liked it a lot.</p>" * 9 + "</div>"
    alone = main_text(f"<div class='content with-sidebar'>{inner}</div>")
    assert alone and alone == main_text(inner)
    if "Short" not in inner:
        assert main_text(f"<div class='content has-comments'>{inner}{comments}</div>") == alone


@pytest.mark.parametrize("page, expected", [
    ("<div>x" * 60_000, 60_000),
    ("<div class=ads>" * 60_000 + "x", 0),
    ("<div>" * 60_000 + "</p></b>" * 60_000 + f"<article>{STORY}</article>", 4),
])
def test_deep_nesting_takes_time_in_proportion(page, expected):
    """Pages with tens of thousands of unclosed tags; a few seconds at most."""
    start = time.process_time()
    assert len(main_text(page).splitlines()) == expected
    assert time.process_time() - start < 20


def test_pages_without_text_stay(spark):
    pages = spark.createDataFrame([(1, "u", None, 0), (2, None, "", 0), (3, "u", "<p>x", 0)], "page_id long, url string, html string, n_chars int")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, "u", "", 0), (2, None, "", 0), (3, "u", "x", 1)]
