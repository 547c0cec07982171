"""Ordered deduplication.

``dedup_first`` keeps, per key, the whole row that sorts first by the given order
columns. It is written as ``groupBy(key).agg(min(struct(order..., rest...)))``
rather than a ``row_number`` window: the aggregate combines map-side, so a key that
recurs on a third of all pages is reduced inside each map task before the shuffle,
and no task ever holds all copies of one hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple (strings by code point).

    Rows tied on the whole order tuple are identical in the order columns; among
    them the one with the smallest remaining columns is kept, so the result is
    deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_first." + c).alias(c) for c in df.columns if c not in keys])
