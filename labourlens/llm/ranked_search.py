"""Ranked lexical search: the best documents for each of many items, by the terms they share.

The index is split by term. Bundles of items travel through the owners of their terms, the
rarest first, and carry the scores that documents have so far; each owner adds what its
terms contribute. A bundle's scores are kept per block of documents, so a task holds one
block at a time, and documents that can no longer be among the best are left behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourlens.llm.membership import IdFilter
from labourlens.llm.tables import stored
from labourlens.llm.words import WordHashes, hash_words

#: Terms are ASCII letters and digits and all other characters beyond ASCII; A-Z are lower-cased.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: An owner has the terms found in up to this share of the documents and in more than the one before it.
OWNERS = (0.02, 0.1, 1.0)
#: Items of a bundle, about.
BUNDLE = 256
#: No occurrence of a term adds more than this times its weight.
MOST = 1_000_000
_SCORES = "bundle int, block long, item int, docs binary, scores binary"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for a null text."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_TERMS).split() if isinstance(text, str) else []


def _sizes(docs: DataFrame) -> tuple[int, int]:
    """The number of documents with a term, and of all their terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = np.array([len(terms_of(text)) for text in batch["text"]], np.int64)
            yield pd.DataFrame({"docs": [(n > 0).sum()], "terms": [n.sum()]})

    row = docs.select("text").mapInPandas(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def item_terms(items: DataFrame) -> DataFrame:
    """How often each item has each term: ``item_id``, ``term`` (its hash) and ``times``; equal rows count once."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            hashes = [hash_words(terms_of(text), known).view(np.int64) for text in batch["text"]]
            ids = batch["item_id"].astype("Int64").repeat([len(x) for x in hashes])
            yield pd.DataFrame({"item_id": ids.array, "term": np.concatenate([np.zeros(0, np.int64), *hashes])})

    return items.select("item_id", "text").distinct().mapInPandas(split, "item_id long, term long").groupBy("item_id", "term").agg(F.count("*").alias("times"))


def term_index(docs: DataFrame, wanted: IdFilter, n_docs: int, n_terms: int) -> DataFrame:
    """For each block of documents, one row per term that may be wanted, and one with the documents' ids.

    ``docs`` (places in the block) and ``parts`` (what each document adds per unit of the
    term's weight) are packed arrays; ``held`` counts the documents with the term. The row
    with a null ``term`` has the block's ``ids`` in ascending order.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for number, batch in enumerate(batches):
            block = (TaskContext.get().partitionId() << 32) + number
            batch = batch.sort_values("doc_id", kind="stable", na_position="last")
            ids = batch["doc_id"].dropna().to_numpy(np.int64)
            sizes, found = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)]
            for i, text in enumerate(batch["text"]):
                hashes = hash_words(terms_of(text), known).view(np.int64)
                sizes[i] = len(hashes)
                found.append(hashes[wanted.may_have(hashes)])
            term, doc = np.concatenate(found), np.repeat(np.arange(len(batch)), [len(x) for x in found[1:]])
            order = np.lexsort((doc, term))
            term, doc = term[order], doc[order]
            first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))[: len(term)])
            times = np.diff(np.append(first, len(term)))
            term, doc = term[first], doc[first]
            length = 75 + 25 * sizes * n_docs // max(n_terms, 1)
            part = (1_000_000_000 * times // (1000 * times + 12 * length[doc])).astype(np.uint32)
            edges = np.append(np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)]), len(term))
            rows = [(block, None, None, None, None, ids)]
            for a, b in pairwise(edges):
                # Documents without an id count, but are never found; they stand last.
                named = a + np.searchsorted(doc[a:b], len(ids))
                rows.append((block, term[a], b - a, doc[a:named].astype(np.uint32).tobytes(), part[a:named].tobytes(), None))
            yield pd.DataFrame(rows, columns=["block", "term", "held", "docs", "parts", "ids"], dtype=object).astype({"term": "Int64", "held": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(index, "block long, term long, held long, docs binary, parts binary, ids array<long>")


def _owner(k: int, last: bool):
    def add(scores: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        """The scores of one bundle in one block after this owner's terms."""
        total: dict[int, np.ndarray] = {}
        rest: dict[int, int] = {}
        postings = [np.frombuffer(docs, np.uint32) for docs in terms["docs"]]
        held = [np.frombuffer(docs, np.uint32) for docs in scores["docs"]]
        size = 1 + max((int(docs[-1]) for docs in [*postings, *held] if len(docs)), default=0)
        for item, docs, values in zip(scores["item"], held, scores["scores"], strict=True):
            total[item] = np.zeros(size, np.int64)
            total[item][docs] = np.frombuffer(values, np.int64)
        for docs, parts, weight, asked in zip(postings, terms["parts"], terms["weight"], terms["asked"], strict=True):
            adds = np.frombuffer(parts, np.uint32).astype(np.int64) * weight
            for one in asked:
                item = one["item"]
                if item not in total:
                    total[item] = np.zeros(size, np.int64)
                total[item][docs] += adds * one["times"]
                rest[item] = one["rest"]
        out = []
        for item, values in total.items():
            docs = np.flatnonzero(values)
            if len(docs) > k:
                # The k-th best so far is surely reached; others must still be able to reach it.
                least = np.partition(values[docs], -k)[-k]
                docs = docs[values[docs] + (0 if last else rest.get(item, least)) >= least]
            if last and len(docs) > k:
                docs = docs[np.lexsort((docs, -values[docs]))[:k]]
                docs.sort()
            if len(docs):
                out.append((item, docs.astype(np.uint32).tobytes(), values[docs].tobytes()))
        key = (terms if len(terms) else scores)[["bundle", "block"]].iloc[0] if out else (0, 0)
        return pd.DataFrame([(*key, *row) for row in out], columns=["bundle", "block", "item", "docs", "scores"])

    return add


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs = [np.frombuffer(x, np.uint32).astype(np.int64) for x in batch["docs"]]
        times = [len(x) for x in docs]
        none = np.zeros(0, np.int64)
        yield pd.DataFrame({
            "bundle": batch["bundle"].repeat(times).array, "item": batch["item"].repeat(times).array, "block": batch["block"].repeat(times).array,
            "place": np.concatenate([none, *docs]), "score": np.concatenate([none, *(np.frombuffer(x, np.int64) for x in batch["scores"])]),
        })


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` (bigint) and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. A document's score grows with how often it has
    the item's terms, less so for long documents, and with how rare these terms are.
    Only scores above 0 count; equal ones rank by ``doc_id``.

    Null and empty texts have no terms. Each row of ``docs`` is a document, also where rows
    share an id; rows without id count for how rare terms are, but are not returned.
    Different texts under one ``item_id`` are one item with all their terms.
    """
    spark = docs.sparkSession
    asked = stored(item_terms(items), "item-terms")
    n_docs, n_terms = _sizes(docs)
    index = stored(term_index(docs, IdFilter(asked.select("term")), n_docs, n_terms), "term-index")

    frequency = index.where("term IS NOT NULL").groupBy("term").agg(F.sum("held").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2.0) / (2.0 * F.col("df") + 1.0))).cast("long")
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNERS[:-1])
    known = frequency.select("term", weight.alias("weight"), owner.alias("owner"))
    ids = asked.select("item_id").distinct()
    bundles = max(1, -(-ids.count() // BUNDLE))
    numbered = Window.partitionBy("bundle").orderBy("item_id")
    ids = ids.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int")).withColumn("item", F.row_number().over(numbered))
    ids = stored(ids.withColumnRenamed("item_id", "named"), "bundles")
    later = Window.partitionBy("bundle", "item").orderBy(F.desc("owner")).rangeBetween(Window.unboundedPreceding, -1)
    terms = asked.join(known, "term").join(ids, F.col("item_id").eqNullSafe(F.col("named")))
    terms = terms.withColumn("rest", F.coalesce(F.sum(F.col("times") * F.col("weight") * MOST).over(later), F.lit(0)))
    terms = terms.groupBy("bundle", "owner", "term", "weight").agg(F.collect_list(F.struct("item", "times", "rest")).alias("asked"))
    terms = stored(terms, "asked-terms")

    scores = spark.createDataFrame([], _SCORES)
    for number in range(len(OWNERS)):
        owned = index.drop("ids", "held").join(terms.where(F.col("owner") == number), "term")
        add = _owner(k, number == len(OWNERS) - 1)
        scores = scores.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInPandas(add, _SCORES)
    best = scores.mapInPandas(_unpacked, "bundle int, item int, block long, place long, score long")
    named = best.join(index.where("term IS NULL").select("block", "ids"), "block").select(
        "bundle", "item", F.get("ids", F.col("place").cast("int")).alias("doc_id"), "score"
    )
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("bundle", "item").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).join(ids, ["bundle", "item"]).select(F.col("named").alias("item_id"), "rank", "doc_id", "score")
