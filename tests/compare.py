"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["reviews", "businesses", "users", "word_list", "training_text", "stop_words"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _is_missing(x) -> bool:
    if isinstance(x, (list, tuple, np.ndarray, dict)):
        return False
    return bool(pd.isna(x))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if _is_missing(x) else x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    rows = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return cols, sorted(rows, key=repr)


def assert_same(sdf, root: str, sql: str) -> None:
    cols, got = spark_rows(sdf)
    expected = rows_of(duck(root, sql), cols)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    mismatches = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:2]}"
