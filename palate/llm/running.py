"""Running totals that no single task has to compute alone.

A window over a whole group would put the group into one task.  Here rows
are cut into slices along their order: totals per slice are small and give
each slice its offset, and a window inside each slice adds the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slice_bits(rows: int) -> int:
    """Bits for about sqrt(rows) slices: as many slices as rows in a slice."""
    return max(1, math.ceil(math.log2(max(rows, 2)) / 2))


def hash_slice(position: Column, bits: int) -> Column:
    """The slice of a 64-bit hash, in the order of the hashes."""
    return F.shiftright(position, 64 - bits)


def running_total(df: DataFrame, group: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group up to and including each row.

    ``part`` numbers slices that follow ``order``; ``group`` and ``part``
    hold no nulls.  Rows that tie in ``order`` are added in any order.
    """
    keys = [*group, part]
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.sum(value).alias("_total"))
               .select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(offsets, keys)
            .withColumn(name, F.col("_offset") + F.sum(value).over(within)).drop("_offset"))
