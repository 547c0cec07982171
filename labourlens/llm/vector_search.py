"""Exact top-k search by inner product, with a three-phase uniform threshold.

Vectors are stored as lists: each holds one slice of the dimensions and scores every
candidate by that slice alone. A candidate's score is the sum over the lists.

1. Each list reports its k best candidates for a query. Their full scores give a cutoff
   that the query's k-th best score cannot be below.
2. A candidate at or above the cutoff must reach cutoff / lists in some list, so each
   list reports all candidates that do.
3. Full scores of the reported candidates decide.

Candidates lie in tiles and queries in blocks, both of bounded size; every block visits
every tile. A tile holds the slices of all lists, so that the scores of what they report
are summed up on the spot and at most k candidates a query leave a tile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.llm.tables import stored

LISTS = 2
#: Candidates of a tile and queries of a block, about, and queries scored at a time.
TILE, BLOCK, STEP = 8_192, 8_192, 256
#: Below every score.
_NONE = -(2**62)


def whole_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(doubles, lambda x: F.floor(x * scale)))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both inputs have ``vec_id`` (bigint) and ``vector`` (array of bigint); rows with a
    null are left out. A query does not find its own id. Ties go to the smaller id;
    with fewer than ``k`` others, all are returned. A shorter vector counts as filled up with zeros.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors = vectors.select("vec_id", "vector").dropna()
    # Equal vectors score alike, so only their k + 1 smallest ids can be in a result.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    vectors = stored(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = stored(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).dropna(), "queries")
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    tiles = _packed(vectors, "vec_id", "vector", TILE, width, "tile")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    first = _visit(tiles, queries.withColumn("cutoff", F.lit(None).cast("long")), width, k)
    known = first.withColumn("place", F.row_number().over(ranked))
    cutoffs = known.where(F.col("place") == k).select("query_id", F.col("score").alias("cutoff"))

    enough = _visit(tiles, queries.join(cutoffs, "query_id", "left").fillna({"cutoff": _NONE}), width, k)
    result = enough.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return result.select("query_id", "rank", "vec_id", "score")


def _packed(rows: DataFrame, key: str, vector: str, most: int, width: int, name: str, extra: str | None = None) -> DataFrame:
    """Rows put together by hash into groups of about ``most``: ids and one matrix as bytes, in the narrowest integers."""
    groups = -(-rows.count() // most) or 1

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((len(frame), width), np.int64)
        for i, x in enumerate(frame[vector]):
            matrix[i, : len(x)] = x[:width]
        kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= matrix.min() and matrix.max() <= np.iinfo(t).max)
        more = {"cutoffs": [frame[extra].to_numpy(np.int64).tobytes() if frame[extra].notna().all() else None]} if extra else {}
        return pd.DataFrame({name: [int(frame[name].iloc[0])], f"{name}_ids": [frame[key].to_numpy(np.int64).tobytes()], f"{name}_matrix": [matrix.astype(kind).tobytes()], **more})

    kinds = f"{name} int, {name}_ids binary, {name}_matrix binary" + ", cutoffs binary" * bool(extra)
    packed = rows.withColumn(name, F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")).groupBy(name).applyInPandas(pack, kinds)
    return stored(packed, f"{name}s")


def _unpacked(ids: bytes, matrix: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(matrix, f"i{len(matrix) // (len(names) * width)}").reshape(len(names), width)


def _visit(tiles: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` best of what the lists report from every tile for every query, with full scores.

    A list reports all that reach its part of the query's ``cutoff``, or its k best where that is null.
    """
    blocks = _packed(queries, "query_id", "query", BLOCK, width, "block", "cutoff")
    edges = np.linspace(0, width, LISTS + 1).astype(int)
    slices = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def best(names: np.ndarray, wanted: np.ndarray, cutoffs: np.ndarray | None, ids: np.ndarray, items: np.ndarray) -> pd.DataFrame:
        """What a tile's lists report for a few queries."""
        others = names[:, None] != ids[None, :]
        parts = [wanted[:, part] @ items[:, part].T for part in slices]
        reported = np.zeros(others.shape, bool)
        for part in parts:
            if cutoffs is not None:
                reported |= part >= -(-cutoffs // LISTS)[:, None]
            elif len(ids) > k:
                # One more than k, as the query itself may be among them.
                np.put_along_axis(reported, np.argpartition(part, -k - 1, axis=1)[:, -k - 1 :], True, axis=1)
            else:
                reported[:] = True
        query, item = np.nonzero(reported & others)
        score = sum(part[query, item] for part in parts).astype(np.int64)
        if cutoffs is not None:
            enough = score >= cutoffs[query]
            query, item, score = query[enough], item[enough], score[enough]
        order = np.lexsort((ids[item], -score, query))
        query, item, score = query[order], item[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return pd.DataFrame({"query_id": names[query], "vec_id": ids[item], "score": score})[place < k]

    def score(pair: pd.DataFrame) -> pd.DataFrame:
        row = next(pair.itertuples(index=False))
        ids, items = _unpacked(row.tile_ids, row.tile_matrix, width)
        names, wanted = _unpacked(row.block_ids, row.block_matrix, width)
        cutoffs = None if row.cutoffs is None else np.frombuffer(row.cutoffs, np.int64)
        # Whole numbers below 2^53 are exact as doubles, and these multiply faster.
        exact = width * float(np.abs(items.astype(float)).max()) * float(np.abs(wanted.astype(float)).max()) < 2**53
        items, wanted = (x.astype(float if exact else np.int64) for x in (items, wanted))
        steps = [slice(i, i + STEP) for i in range(0, len(names), STEP)]
        return pd.concat([best(names[s], wanted[s], None if cutoffs is None else cutoffs[s], ids, items) for s in steps])

    # One pair at a time reaches a task's memory, however many there are.
    return tiles.crossJoin(blocks).groupBy("tile", "block").applyInPandas(score, "query_id long, vec_id long, score long")
