"""Joins on ids that move only the rows that may match.

Moving a table's texts to meet a short list of ids costs far more than the list. A bit
table of hashed ids, of bounded size, tells most rows without a match before the shuffle;
the join then decides about the rest, so results are exact however full the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlens.llm.words import mixed

#: Bits an id, and the powers of two that bound the table (16 MB at most).
BITS_AN_ID, LEAST, MOST = 32, 10, 27


class IdFilter:
    """Tells which ids are surely not in a table's first column."""

    def __init__(self, ids: DataFrame):
        ids = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).dropna()
        self.power = power = min(max((ids.count() * BITS_AN_ID).bit_length(), LEAST), MOST)

        def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                place = np.unique(_place(batch["id"].to_numpy(np.int64), power))
                cell, start = np.unique(place >> 5, return_index=True)
                bits = np.bitwise_or.reduceat(1 << (place & 31), start) if len(place) else place
                yield pd.DataFrame({"cell": cell, "bits": bits})

        # There may be millions of cells: as columns they take a few bytes each, as rows hundreds.
        cells = ids.mapInPandas(mark, "cell long, bits long").groupBy(F.col("cell").cast("int")).agg(F.bit_or("bits").alias("bits")).toArrow()
        self.table = np.zeros(1 << (power - 5), np.uint32)
        self.table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    def may_have(self, ids: np.ndarray) -> np.ndarray:
        place = _place(ids, self.power)
        return (self.table[place >> 5] >> (place & 31)) & 1 == 1

    def column(self) -> Callable[[str], Column]:
        """The same test as a function of an id column; false for null."""

        @F.pandas_udf("boolean")
        def may_have(ids: pd.Series) -> pd.Series:
            return pd.Series(self.may_have(ids.fillna(0).to_numpy(np.int64)) & ids.notna().to_numpy())

        return may_have


def _place(ids: np.ndarray, power: int) -> np.ndarray:
    """The bit of each id."""
    return (mixed(ids.view(np.uint64)) >> np.uint64(64 - power)).astype(np.int64)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in the first column of ``ids``; rows without id stay."""
    may_have = IdFilter(ids).column()("doc_id")
    listed = docs.where(may_have).join(ids, F.col("doc_id") == ids[ids.columns[0]], "left_anti")
    return docs.where(~may_have).union(listed)


class ListedIds:
    """Tells exactly which ids of ``docs`` are in the first column of ``ids``, so that no text is moved to find out.

    A second bit table holds the ids that the first takes for listed ones by mistake. Only
    listed ids that the second table may have as well are kept as they are, few of them.
    """

    def __init__(self, docs: DataFrame, ids: DataFrame):
        ids = ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id")).dropna().distinct()
        self.listed = IdFilter(ids)
        self.mistaken = IdFilter(docs.select("doc_id").where(self.listed.column()("doc_id")).join(ids, "doc_id", "left_anti"))
        self.both = ids.where(self.mistaken.column()("doc_id")).toArrow()["doc_id"].to_numpy()

    def has(self, ids: np.ndarray) -> np.ndarray:
        found = self.listed.may_have(ids)
        unsure = found & self.mistaken.may_have(ids)
        found[unsure] = np.isin(ids[unsure], self.both)
        return found
