"""Near-duplicate documents: min-max hashing proposes groups, full shingle sets confirm links.

1. One pass over the texts makes, per document, a digest of its shingle set and a
   signature: the minimum and the maximum of the set under each permutation, so each
   hash evaluation yields two signature values. Values are banded into bucket keys.
2. Documents with equal sets form a class; only its smallest id goes on.
3. Classes that share a bucket are joined to candidate groups.
4. Within a candidate group, full sets are compared. Large groups are cut into blocks
   and every pair of blocks is a task's work of bounded size; each reports only the
   links that span its linked documents, not all pairs.
5. The links' connected components are the near-duplicate groups.

A pair at similarity s shares a bucket with probability 1 - (1 - s^rows)^bands, which
is above 0.9999 at 0.85 and 0.999 at 0.8 with the default 30 bands of 6 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.llm.components import connected_components
from labourlens.llm.membership import IdFilter, without_ids
from labourlens.llm.tables import stored
from labourlens.llm.words import WordHashes, mixed, shingle_set

BANDS = 30
ROWS = 6
#: Documents of one block of a large candidate group.
BLOCK = 512
SEED = 20_240_601


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its shingle count and near-duplicate group.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Two
    documents are linked if ``100 * shared >= percent * union`` over their distinct
    shingles of ``words`` words (A-Z lower-cased, ASCII white space between words); a
    shorter text is one shingle. Groups are the connected components of the links.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (whether the row's id is that id). Null,
    empty and blank texts have no shingles and are a group of their own. Rows that
    share an id count as one document. A row without id gets a null ``component_id``
    and is kept. An empty table gives an empty table.
    """
    signed = stored(docs.select("doc_id", "text").mapInPandas(_signer(words), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    member = full.select("doc_id", "digest").join(classes, "digest").select("doc_id", "first_id")
    copies = member.where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))

    first = full.join(classes, (full.doc_id == classes.first_id) & (full.digest == classes.digest), "left_semi")
    in_bucket = first.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = in_bucket.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    proposed = in_bucket.join(buckets, "bucket").where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    groups = stored(connected_components(proposed), "candidate-groups")

    links = _confirmed(docs, groups, words, percent)
    found = connected_components(copies.union(links))
    return (
        signed.select("doc_id", "n_shingles")
        .join(found, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id."""
    extra = stored(near_duplicates(docs, words, percent).where("NOT kept").select(F.col("doc_id").alias("extra_id")).distinct(), "extra-copies")
    return without_ids(docs, extra)


def _confirmed(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of a candidate group whose full sets are similar enough."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    placed = groups.join(sizes, "component").select(
        F.col("node"), F.col("component").alias("grp"), F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")
    )
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    made = docs.select("doc_id", "text").mapInPandas(_set_maker(words, IdFilter(groups.select("node"))), "doc_id long, items binary")
    sets = made.join(placed, F.col("doc_id") == F.col("node"))
    # A block meets every other block of its group once; a group of one block is one task's work.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.expr("filter(sequence(0, blocks - 1), x -> x != block)"))).alias("other")
    tiles = sets.select("doc_id", "items", "grp", "block", other).select(
        "doc_id", "items", "grp", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    tiles = tiles.repartition("grp", "i", "j").sortWithinPartitions("grp", "i", "j")
    return tiles.mapInPandas(_linker(percent), "a long, b long")


def _signer(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        random = np.random.default_rng(SEED)
        hashes = BANDS * ROWS // 2
        factor = random.integers(0, 2**32, (hashes, 1), np.uint32) | np.uint32(1)
        offset = random.integers(0, 2**32, (hashes, 1), np.uint32)
        weight = random.integers(0, 2**63, ROWS, np.uint64) | np.uint64(1)
        band_no = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            out = []
            for text in batch["text"]:
                items = shingle_set(text, words, known)
                if not len(items):
                    out.append((0, None, None))
                    continue
                low = np.full(hashes, 2**32 - 1, np.uint32)
                high = np.zeros(hashes, np.uint32)
                narrow = (items >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(narrow), 2048):
                    hashed = narrow[at : at + 2048] * factor + offset
                    np.minimum(low, hashed.min(1), out=low)
                    np.maximum(high, hashed.max(1), out=high)
                rows = np.concatenate([low, high]).astype(np.uint64).reshape(ROWS, BANDS)
                bands = mixed((rows * weight[:, None]).sum(0, dtype=np.uint64) + band_no)
                digest = np.array([items.sum(dtype=np.uint64), mixed(items).sum(dtype=np.uint64)]).tobytes()
                out.append((len(items), digest, bands.view(np.int64)))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [x[0] for x in out],
                "digest": [x[1] for x in out], "bands": [x[2] for x in out],
            })

    return sign


def _set_maker(words: int, wanted: IdFilter):
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            batch = batch[batch["doc_id"].notna()]
            batch = batch[wanted.may_have(batch["doc_id"].to_numpy(np.int64))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "items": [shingle_set(text, words, known).tobytes() for text in batch["text"]]})

    return make


def _linker(percent: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch[["grp", "i", "j", "doc_id", "items"]].itertuples(index=False, name=None))
        found: list[tuple[int, int]] = []
        for _, tile in groupby(rows, key=lambda row: row[:3]):
            ids, items = zip(*((row[3], np.frombuffer(row[4], np.uint64)) for row in tile), strict=True)
            found += spanning_links(ids, items, percent)
            if len(found) > 100_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return link


def spanning_links(ids: tuple[int, ...], items: tuple[np.ndarray, ...], percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents which similar pairs connect, one a document at most."""
    count = len(ids)
    if count < 2:
        return []
    size = np.array([len(x) for x in items])
    value, place, times = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), size)
    shared = times > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((count, count), np.float32)
    width = 4096
    for at in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [at, at + width])
        part = np.zeros((count, width), np.float32)
        part[owner[lo:hi], column[lo:hi] - at] = 1
        both += part @ part.T
    union = size[:, None] + size[None, :] - both
    similar = 100 * both.astype(np.float64) >= percent * union.astype(np.float64)
    np.fill_diagonal(similar, True)
    label = np.arange(count)
    while True:
        # The smallest label among a document's similar ones, then that label's own.
        least = np.where(similar, label[None, :], count).min(1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    return [(ids[i], ids[r]) for i, r in enumerate(label) if i != r]
