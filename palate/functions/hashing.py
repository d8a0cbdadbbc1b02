"""Deterministic hashes used for repeatable sampling and feature hashing."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unit_hash(key: Column, seed: int | str) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('{seed}:{key}').

    The value depends only on the seed and the key, so samples built on it
    do not change with partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def murmur3_32(texts: list[bytes], seed: int = 42) -> np.ndarray:
    """Standard 32-bit MurmurHash3 (x86 variant) of texts of one length, as unsigned integers."""
    def rotated(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint32(bits)) | (x >> np.uint32(32 - bits))

    def mixed(k: np.ndarray) -> np.ndarray:
        return rotated(k * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)

    length = len(texts[0])
    padded = np.frombuffer(b"".join(t + bytes(-length % 4) for t in texts), "<u4").reshape(len(texts), -(-length // 4))
    h = np.full(len(texts), seed, "uint32")
    for i in range(length // 4):
        h = rotated(h ^ mixed(padded[:, i]), 13) * np.uint32(5) + np.uint32(0xE6546B64)
    if length % 4:
        h ^= mixed(padded[:, -1])
    h ^= np.uint32(length)
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return h ^ (h >> np.uint32(16))


# Ship this module's code with the function that uses it, so Python workers
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bucket_of(term: Column, num_buckets: int, seed: int = 42) -> Column:
    """Non-negative ``murmur3(utf8(term)) mod num_buckets`` as an int column.

    Spark's built-in ``hash`` treats the trailing bytes of a string
    differently from the standard algorithm, so the standard one runs in an
    Arrow-batched pandas function; callers apply it to distinct terms only.
    """
    @F.pandas_udf(T.IntegerType())
    def _bucket(terms: pd.Series) -> pd.Series:
        encoded = terms.str.encode("utf-8")
        return encoded.groupby(encoded.str.len()).transform(
            lambda same: murmur3_32(same.tolist(), seed).view("int32") % num_buckets).astype("int32")

    return _bucket(term)
