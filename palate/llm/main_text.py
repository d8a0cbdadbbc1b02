"""Extract the main text of web pages by tag-path ratios.

Every block of text hangs on a path of tags from the root.  Article text
shows as paths whose blocks are long and rich in punctuation; menus and
notices have short blocks without it.  Ratios are taken per path over the
whole page and fused into one score, which rises inside an article element
that holds much of the text and falls inside elements named like page furniture.
Scores are smoothed over neighbours in the same section and compared with the page's mean; the sections
with a high score are the main text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that end the block of text before them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
APART = frozenset("""aside button canvas dialog footer form head header iframe nav noscript object script select style svg
template textarea title""".split())
# Words in class, id or role that mark page furniture, adverts, notices and reader comments.
FURNITURE = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|
cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|
related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""", re.I | re.X)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟،]")
ARTICLES = frozenset(["article", "main"])
# Elements that are chosen or left as a whole, apart from further such elements in them.
SECTIONS = frozenset("article body center dd details div fieldset main section".split())
NOTICE_CHARS = 200  # what is named like furniture and holds less text is furniture
LOWERED = 0.1  # factor of the score for each enclosing element with such a name
LEAST_SHARE = 1 / 3  # of the mean score


class Element(NamedTuple):
    """An open element and what encloses the text in it.  Paths are numbers; see ``Blocks.paths``."""

    tag: str
    path: int = 0  # of block elements
    apart: bool = False  # never article text
    section: int = 0  # path of the innermost section
    article: int = 0  # number of the outermost article element; 0 if none
    named: int = 0  # number of the outermost element named like furniture; 0 if none
    names: int = 0  # how many such elements there are


class Block(NamedTuple):
    within: Element
    text: str
    linked: int  # characters inside links


class Blocks(HTMLParser):
    """Blocks of visible text in page order.

    What a tag needs to know of the open elements is kept up to date, so the
    work grows with the page, however deep its elements are nested.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.parts, self.linked, self.seen = [], [], 0, 0
        self.open = [Element("")]
        self.paths = {}  # (path around it, tag, name) -> number
        self.places = defaultdict(list)  # per tag, where in ``open`` it stands
        self.blocks = [0]  # where in ``open`` block elements stand

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(self.open[-1], text, self.linked))
        self.parts, self.linked = [], 0

    def close_from(self, depth: int):
        if self.blocks[-1] >= depth:
            self.end_block()
        while len(self.open) > depth:
            self.places[self.open.pop().tag].pop()
        while self.blocks[-1] >= depth:
            self.blocks.pop()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            around = self.open[self.blocks[-1]].tag
            if around == "p" or around == tag == "li":  # both end where the next begins
                self.close_from(self.blocks[-1])
        if tag in VOID:
            self.parts.append(" ")
            return
        self.seen += 1
        _, path, apart, section, article, named, names = self.open[-1]
        marks = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "hidden")}
        apart = apart or tag in APART or "hidden" in marks
        if tag not in ("html", "body") and any(map(FURNITURE.search, marks.values())):
            named, names = named or self.seen, names + 1
        if tag in BLOCKS:
            if self.open[self.blocks[-1]].tag == "td":  # a cell with blocks in it is layout
                section = path
            path = self.paths.setdefault((path, tag, marks.get("class") or marks.get("id") or ""), len(self.paths) + 1)
            self.blocks.append(len(self.open))
        if tag in SECTIONS:
            section = path
        if tag in ARTICLES:
            article = article or self.seen
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, path, apart, section, article, named, names))

    def handle_endtag(self, tag):
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def handle_data(self, data):
        if not self.open[-1].apart:
            self.parts.append(data)
            if self.places["a"]:
                self.linked += len(data)


def without_notices(blocks: list[Block]) -> list[Block]:
    """Leave out elements that are named like furniture and hold little text and no article."""
    held = Counter()
    for within, text, _ in blocks:
        held[within.named] += len(text)
    return [b for b in blocks if not b.within.named or b.within.article or held[b.within.named] >= NOTICE_CHARS]


def scores(blocks: list[Block]) -> list[float]:
    """Per block the score of its tag path, smoothed over the neighbours in its section."""
    sums = defaultdict(lambda: [0, 0, 0])  # per path: blocks, characters outside links, punctuation marks
    held = Counter()  # characters per article element
    for within, text, linked in blocks:
        total = sums[within.path]
        total[0] += 1
        total[1] += max(len(text) - linked, 0)
        total[2] += len(PUNCTUATION.findall(text))
        held[within.article] += len(text)
    size = held.total()
    held[0] = 0
    ratios = {path: (chars / n) * (1 + marks / n) for path, (n, chars, marks) in sums.items()}
    plain = [ratios[b.within.path] * (1 + held[b.within.article] / size) for b in blocks]
    # A name on what encloses the best text says nothing against it.
    usual = max(zip(plain, blocks), key=lambda x: x[0] * LOWERED ** x[1].within.names)[1].within.names
    found = [score * LOWERED ** max(b.within.names - usual, 0) for score, b in zip(plain, blocks)]
    sections = [None, *(b.within.section for b in blocks), None]
    padded = [0.0, *found, 0.0]
    return [(2 * padded[i] + sum(padded[j] if sections[j] == sections[i] else padded[i] for j in (i - 1, i + 1))) / 4
            for i in range(1, len(blocks) + 1)]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = without_notices(parser.found)
    if not blocks:
        return ""
    found = scores(blocks)
    # Weighted by length, so that many short blocks don't lower the mean.
    least = LEAST_SHARE * sum(s * len(b.text) for s, b in zip(found, blocks)) / sum(len(b.text) for b in blocks)
    chosen = {b.within.section for s, b in zip(found, blocks) if s >= least}
    return "\n".join(b.text for b in blocks if b.within.section in chosen)


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``keep``, text, n_chars: one row per page.

    Null and empty pages, and pages without text, give an empty text.
    Broken markup is read as browsers do: missing end tags are implied.
    """
    def extracted(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch.column(len(keep)).to_pylist()]
            yield pa.record_batch([*batch.columns[:len(keep)], pa.array(texts, pa.string())], names=[*keep, "text"])

    rows = pages.select(*keep, html)
    return (rows.mapInArrow(extracted, T.StructType([*rows.schema.fields[:len(keep)], T.StructField("text", T.StringType())]))
            .withColumn("n_chars", F.length("text").cast("long")))
