"""Exact token counts of texts under a sentencepiece model.

Counting needs lengths only, so texts are cut where no token can reach
across and each distinct piece is encoded once.  A token of the model never
holds a word start (U+2581, the model's sign for a space) after another
character; a space that follows a non-space is therefore a safe boundary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_START = "▁"
SAFE_SPACE = re.compile(f"(?<=[^ {WORD_START}]) (?=.)", re.DOTALL)


def default_model() -> str:
    """The tokenizer model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def slices(text: str, size: int) -> Iterator[str]:
    """Cut a long text at safe spaces into slices of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_SPACE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def pieces(text: str) -> list[str]:
    """Cut a text at every safe space."""
    plain = "  " not in text and WORD_START not in text and text[:1] != " " and text[-1:] != " "
    return text.split(" ") if plain else SAFE_SPACE.split(text)


class PieceCounter:
    """Token counts of texts, with the counts of pieces met before kept up to a bound."""

    def __init__(self, model: bytes, remember: int = 400_000):
        from sentencepiece import SentencePieceProcessor
        self.encoder = SentencePieceProcessor(model_proto=model)
        self.remember, self.known = remember, {}
        names = map(self.encoder.id_to_piece, range(self.encoder.get_piece_size()))
        if any(re.search(f"[^{WORD_START}]{WORD_START}", name) for name in names):
            raise ValueError("the model has tokens that reach across words")
        if self.encoder.encode("a   b", out_type=str) != self.encoder.encode("a", out_type=str) + self.encoder.encode("  b", out_type=str):
            raise ValueError("the model changes white space")

    def counts(self, texts: list[str]) -> list[int]:
        cut = [pieces(text) if text else [] for text in texts]
        if len(self.known) > self.remember:
            self.known = {}
        new = list({piece for row in cut for piece in row}.difference(self.known))
        self.known.update(zip(new, map(len, self.encoder.encode(new, num_threads=1))))
        return [sum(map(self.known.__getitem__, row)) for row in cut]


def by_size(texts: list[str | None], size: int) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of about ``size`` characters: row numbers and the rows' slices."""
    rows, held, total = [], [], 0
    for row, text in enumerate(texts):
        for part in slices(text or "", size):
            rows.append(row)
            held.append(part)
            total += len(part)
            if total >= size:
                yield rows, held
                rows, held, total = [], [], 0
    yield rows, held


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                 limit: int = 4096, batch_chars: int = 2_000_000) -> DataFrame:
    """Columns ``key``, n_bytes, n_tokens, over_limit: one row per input row.

    Counts are those of the sentencepiece library for whole texts without
    begin or end tokens.  Null and empty texts have 0 bytes and 0 tokens;
    repeated rows stay; other input columns are ignored.  The model file is
    read here and travels with the tasks, so executors need no copy.
    """
    model = Path(model_file).read_bytes()

    def counted(batches):
        counter = PieceCounter(model)
        for batch in batches:
            totals = [0] * batch.num_rows
            for rows, texts in by_size(batch.column(1).to_pylist(), batch_chars):
                for row, n in zip(rows, counter.counts(texts)):
                    totals[row] += n
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                                  names=[key, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key), F.col(text), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    out = T.StructType([rows.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(counted, out).withColumn("over_limit", F.col("n_tokens") > limit)
