"""Audit how the sources of a language differ in the words they use.

Texts are counted as chunks between white space.  The same chunks come up all
over a corpus, so each different one is cut into terms once, and its terms are
joined back to the counts.  What a document, a source or a language uses is then
compared term by term, in whole numbers only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palate.session import fresh_dir, materialize

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # terms are letters of ASCII and everything beyond ASCII
SHARE = 1_000_000_000  # shares of a term are counted in parts of this
USES = ["sources", "counts", "common", "documents"]  # of a chunk or term in a language
SCHEMA = "lang string, {} {}, sources array<string>, counts array<long>, common boolean, documents array<long>"


def numbering() -> defaultdict:
    """Gives every new key the next number."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def in_pieces(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Small batches, since both sides hold a batch while it is handed over.

    Workers go on to other tasks, so what building the table took is given back first.
    """
    pa.default_memory_pool().release_unused()
    yield from table.to_batches(max_chunksize=20_000)


class ChunkCounts:
    """Chunks of documents, counted by language and source."""

    def __init__(self):
        self.chunks, self.langs, self.sources = numbering(), numbering(), numbering()
        self.documents, self.words, self.size = [], [], 0

    def add(self, document: int, lang: str, source: str, text: bytes):
        """An empty chunk leads each text, so that no source gets lost."""
        self.documents.append((document, self.langs[lang], self.sources[source]))
        words = [b"", *text.split()]  # bytes know ASCII white space only, as wanted
        self.words.append(np.fromiter(map(self.chunks.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def rows(self, least: int) -> pa.Table:
        """One row per language and chunk, common if ``least`` documents hold it; else they are listed."""
        document, lang, source = np.array(self.documents, np.int64).reshape(-1, 3).T
        chunks, sources = len(self.chunks), len(self.sources)
        place = np.repeat(np.arange(len(document)), list(map(len, self.words)))
        place *= chunks
        place += np.concatenate([*self.words, np.zeros(0, np.int32)])
        self.words = []
        held, n = np.unique(place, return_counts=True)
        place, chunk = np.divmod(held, max(chunks, 1))  # the chunks of each document
        use = (lang[place] * chunks + chunk) * sources + source[place]
        order = np.argsort(use, kind="stable")
        use, place, n = use[order], place[order], n[order]
        uses = np.flatnonzero(np.diff(use, prepend=-1))  # where a source's documents with a chunk begin
        row = use // max(sources, 1)
        rows = np.flatnonzero(np.diff(row, prepend=-1))
        holders = np.diff(rows, append=len(row))
        few = holders < least

        def lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)

        def named(numbers: dict, places: np.ndarray, kind: pa.DataType) -> pa.Array:
            return pa.array(list(numbers), kind).take(pa.array(places))

        per_row = np.diff(np.searchsorted(uses, rows), append=len(uses))
        return pa.table([named(self.langs, row[rows] // max(chunks, 1), pa.string()), named(self.chunks, row[rows] % max(chunks, 1), pa.binary()),
                         lists(per_row, named(self.sources, use[uses] % max(sources, 1), pa.string())),
                         lists(per_row, pa.array(np.add.reduceat(n, uses) if len(uses) else n)), pa.array(~few),
                         lists(np.where(few, holders, 0), pa.array(document[place[np.repeat(few, holders)]]))],
                        names=["lang", "chunk", *USES])


def count_chunks(docs: DataFrame, lang: str, source: str, text: str, least: int, most_words: int = 3_000_000) -> DataFrame:
    """Columns lang, chunk and those of ``USES``; a chunk has a row from each task that met it."""
    def counted(batches):
        found = ChunkCounts()
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                found.add(*row)
                if found.size > most_words:
                    yield from in_pieces(found.rows(least))
                    found = ChunkCounts()
        yield from in_pieces(found.rows(least))

    rows = docs.select(F.monotonically_increasing_id(), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source)],
                       F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return rows.mapInArrow(counted, SCHEMA.format("chunk", "binary"))


def terms_of(chunks: pa.Array) -> pa.ListArray:
    """The terms in each chunk, in order and with repeats; only A-Z are lower-cased."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(chunks.cast(pa.string())), BETWEEN_TERMS)
    is_term = pc.not_equal(pieces.flatten(), "")
    sizes = np.bincount(pc.list_parent_indices(pieces).filter(is_term), minlength=len(chunks))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pieces.flatten().filter(is_term))


def keys(table: pa.Table) -> pa.Array:
    """Language and term of each row as one text; no term holds the sign between them."""
    found = pc.binary_join_element_wise(table["term"], table["lang"], " ")
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


class TermCounts:
    """What is known of terms by language: occurrences in each source, and their documents until ``least`` are found."""

    def __init__(self, least: int):
        self.least = least
        self.uses, self.holders, self.common = [], [], []
        self.size = self.shrunk = 0

    def add(self, rows: pa.Table):
        names = rows.select(["lang", "term"])
        for column, parts, values in (("sources", self.uses, {"source": "sources", "n": "counts"}), ("documents", self.holders, {"document": "documents"})):
            lists = rows[column].combine_chunks()
            found = names.take(pc.list_parent_indices(lists))
            for name, values_of in values.items():
                found = found.append_column(name, rows[values_of].combine_chunks().flatten())
            parts.append(found)
            self.size += found.num_rows
        self.common.append(names.filter(rows["common"]))
        if self.size > 2 * self.shrunk + 4_000_000:
            self.shrink()

    def shrink(self):
        """Add up what belongs together; documents of terms that are known to be common are no longer needed."""
        both = ["lang", "term"]
        uses = pa.concat_tables(self.uses).group_by([*both, "source"]).aggregate([("n", "sum")]).rename_columns([*both, "source", "n"])
        common = pa.concat_tables(self.common).group_by(both).aggregate([])
        rare = pa.concat_tables(self.holders)
        rare = rare.filter(pc.invert(pc.is_in(keys(rare), keys(common)))).group_by([*both, "document"]).aggregate([])
        sizes = rare.group_by(both).aggregate([([], "count_all")])
        more = sizes.filter(pc.greater_equal(sizes["count_all"], self.least)).select(both)
        self.uses, self.common = [uses], [pa.concat_tables([common, more])]
        self.holders = [rare.filter(pc.invert(pc.is_in(keys(rare), keys(more))))]
        self.size = self.shrunk = uses.num_rows + rare.num_rows

    def rows(self) -> pa.Table:
        """One row per language and term, in the columns that ``add`` takes."""
        self.shrink()
        found = self.uses[0].group_by(["lang", "term"]).aggregate([("source", "list"), ("n", "list")])
        held = self.holders[0].group_by(["lang", "term"]).aggregate([("document", "list")])
        name = keys(found)
        return pa.table({"lang": found["lang"], "term": found["term"], "sources": found["source_list"], "counts": found["n_list"],
                         "common": pc.is_in(name, keys(self.common[0])), "documents": held["document_list"].take(pc.index_in(name, keys(held)))})


def term_counts(chunks: DataFrame, least: int, parts: int) -> DataFrame:
    """Columns lang, term, sources, counts for the terms that at least ``least`` documents of the language hold.

    All rows of a chunk come to one task, which cuts each different chunk
    once; then all rows of a term do.
    """
    def cut(batches):
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            chunks = table["chunk"].combine_chunks().dictionary_encode()
            terms = terms_of(chunks.dictionary).take(chunks.indices)
            found = TermCounts(least)
            found.add(table.take(pc.list_parent_indices(terms)).drop_columns("chunk").append_column("term", terms.flatten()))
            yield from in_pieces(found.rows())

    def added(batches):
        found = TermCounts(least)
        for batch in batches:
            found.add(pa.Table.from_batches([batch]))
        if found.uses:
            rows = found.rows()
            yield from in_pieces(rows.filter(rows["common"]).select(["lang", "term", "sources", "counts"]))

    return (chunks.repartition(parts, "chunk").mapInArrow(cut, SCHEMA.format("term", "string"))
            .repartition(parts, "lang", "term").mapInArrow(added, "lang string, term string, sources array<string>, counts array<long>"))


def share(n: str, total: str) -> Column:
    """1 + floor(SHARE x (n + 2) / total), exact for counts of any size."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20,0)) * {SHARE}) div {total}")


def ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    """The ``most`` greatest values of each source, or all, with their ranks."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    found = rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return found if most is None else found.where(F.col("rank") <= most)


def shares(n: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As ``share``, by long division in steps that fit into a long."""
    found, rest = np.divmod(n + 2, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + digits
    return found + 1


def pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources of a language, summed over the terms of one block.

    Rows with a source give its total; the others are terms with their counts by source.
    """
    totals = rows[rows["source"].notna()]
    names, total = totals["source"].to_numpy(object), totals["total"].to_numpy(np.int64)[:, None]
    terms = rows[rows["source"].isna()]
    counts = np.zeros((len(names), len(terms)), np.int64)
    if len(terms):
        used = np.concatenate(terms["sources"].to_list())
        counts[pd.Index(names).get_indexer(used), np.repeat(np.arange(len(terms)), terms["sources"].map(len))] = np.concatenate(terms["counts"].to_list())
    found, share_of = [], shares(counts, total)
    for i, own in enumerate(share_of):
        values = ((own - share_of) ** 2 // (own + share_of)).sum(axis=1)
        found.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[i], "item": names, "value": values}).drop(index=i))
    return pd.concat(found)


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_documents: int = 10,
                  top_terms: int = 10, block_cells: int = 1 << 21, part_rows: int = 8000) -> DataFrame:
    """Columns lang, source, part, item, value, rank: how each source differs from the others of its language.

    Part ``pair`` has a row for every other source, the most different one first.
    Part ``term`` has the ``top_terms`` terms that the source uses more than
    its language does, by the same measure.  With p and q the shares of a term
    (in parts of a thousand million, two occurrences added to each), a term differs by
    floor((p - q)^2 / (p + q)), and sources by the sum over all kept terms.

    Terms are runs of letters and non-ASCII characters, kept if ``least_documents`` documents of
    the language hold them.  Null languages, sources and texts count as
    empty; repeated rows are documents of their own; other columns are
    ignored.  Sources without any term still have their rows, and ties go to the smaller item.
    Chunks are brought together in a task for every ``part_rows`` documents.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "terms")
    parts = max(1, -(-docs.count() // part_rows))
    term_counts(count_chunks(docs, lang, source, text, least_documents), least_documents, parts).write.parquet(path)
    counts = spark.read.parquet(path)
    everywhere = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    langs = (counts.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(everywhere).alias("size"))
             .select("lang", "terms", F.expr("size + 2 * terms").alias("usual_total")))
    by_source = counts.select("lang", "term", everywhere.alias("usual_n"), F.inline(F.arrays_zip("sources", "counts"))).toDF("lang", "term", "usual_n", "source", "n")
    sizes = by_source.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]).distinct()
    sources = materialize(named.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["size", "terms"])
                          .withColumn("total", F.greatest(F.expr("size + 2 * terms"), F.lit(1))))

    # A block holds some terms of a language with their counts in all of its sources.
    cells = F.max("terms").cast("double") * F.count("*")
    blocks = materialize(sources.groupBy("lang").agg(F.greatest(F.ceil(cells / block_cells), F.lit(1)).alias("blocks")))
    terms = counts.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "sources", "counts")
    totals = sources.join(blocks, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "total")
    pairs = (terms.unionByName(totals, allowMissingColumns=True).groupBy("lang", "block")
             .applyInPandas(pair_sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    above = (by_source.join(sources.select("lang", "source", "total", "usual_total"), ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("usual_n", "usual_total").alias("q"))
             .where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")))
    return ranked(pairs, "pair").unionByName(ranked(above, "term", top_terms))
