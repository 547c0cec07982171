"""Phrases whose words occur together far more often than by chance, per language.

1. All words are counted; those that may be part of a frequent phrase get a number, and the
   texts are stored once as word numbers.
2. Sequences of two to five words are counted length by length, in compact exact counters
   that each task makes and that are merged by the upper bits of their entries. A sequence
   is counted only if all shorter ones within it are frequent; no other can be.
3. Each frequent sequence is cut at every place and scored by the cut that explains it best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourlens.llm import phrase_counts as C
from labourlens.llm.membership import IdFilter
from labourlens.llm.tables import stored
from labourlens.llm.words import mixed, shingle_hashes

#: Words of a phrase at most.
LONGEST = 5
#: Up to this number, word numbers are sent to every task; more are joined by a shuffle.
VOCABULARY = 1_000_000
#: Words handled at a time, and distinct sequences merged at a time, about.
PORTION = 2_000_000
_EDGE = b"."
_CLEAN = bytes(ord(_EDGE) if chr(c) in ".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_and_edges(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with an edge mark wherever a phrase cannot go on."""
    return text.encode("utf-8", "surrogatepass").translate(_CLEAN).replace(_EDGE, b" . ").split() if isinstance(text, str) else []


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of each ``lang``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                here = Counter(word for text in texts for word in words_and_edges(text))
                del here[_EDGE]
                found.update({(lang, word): n for word, n in here.items()})
            if len(found) > PORTION // 4:
                yield table(found)
                found.clear()
        yield table(found)

    def table(found: Counter) -> pd.DataFrame:
        rows = [(lang, word.decode("utf-8", "replace"), n) for (lang, word), n in found.items()]
        return pd.DataFrame(rows, columns=["lang", "word", "n"]).astype({"n": "int64"})

    return docs.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered(words: DataFrame) -> DataFrame:
    """``words`` with a number from 1 each (``id``), which leaves few gaps and needs no order over all of them."""
    parts = words.count() // 1000 + 1
    order = Window.partitionBy("part").orderBy("lang", "word")
    rows = words.withColumn("part", F.pmod(F.xxhash64("lang", "word"), F.lit(parts)).cast("int"))
    return rows.withColumn("id", F.row_number().over(order) * parts - F.col("part")).drop("part")


def _encoded(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The texts as packed word numbers (``ids``), many texts to a row, with 0 between phrases and for other words."""
    if words.count() > VOCABULARY:
        return _encoded_by_join(docs, words)
    known = {lang: dict(zip(part["word"].str.encode("utf-8"), part["id"], strict=True)) for lang, part in words.toPandas().groupby("lang")}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for lang, text in ((row.lang, row.text) for batch in batches for row in batch.itertuples()):
            number = known.get(lang, {})
            parts.append(np.array([0, *(number.get(word, 0) for word in words_and_edges(text))], np.uint32))
            size += len(parts[-1])
            if size > PORTION:
                yield packed(parts)
                parts, size = [], 0
        if parts:
            yield packed(parts)

    def packed(parts: list[np.ndarray]) -> pd.DataFrame:
        ids = np.concatenate(parts)
        return pd.DataFrame({"ids": [ids[np.append(True, (ids[1:] != 0) | (ids[:-1] != 0))].tobytes()]})

    return docs.mapInPandas(encode, "ids binary")


def _encoded_by_join(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The same with the word numbers joined to the words; a row per text."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            found = [word.decode("utf-8", "replace") for word in words_and_edges(row.text)]
            yield pd.DataFrame({"row": row.row, "lang": row.lang, "pos": np.arange(len(found)), "word": pd.Series(found, dtype=object)})

    rows = docs.withColumn("row", F.monotonically_increasing_id())
    split_rows = stored(rows.mapInPandas(split, "row long, lang string, pos int, word string"), "words")
    found = split_rows.join(words.select("lang", "word", "id"), ["lang", "word"])
    lists = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("found"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pos, number in ((pos, number) for batch in batches for pos, number in zip(batch["pos"], batch["id"], strict=True)):
            ids = np.zeros(pos[-1] + 2, np.uint32)
            ids[np.asarray(pos) + 1] = number
            yield pd.DataFrame({"ids": [ids.tobytes()]})

    return lists.select("found.pos", "found.id").mapInPandas(place, "ids binary")


def _marks(ids: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` word numbers."""
    return shingle_hashes(mixed(ids.astype(np.uint64) + np.uint64(1)), n).view(np.int64) if len(ids) >= n else np.zeros(0, np.int64)


def frequent_sequences(texts: DataFrame, n: int, least: int, bits: int, blocks: int, shorter: IdFilter | None) -> DataFrame:
    """Runs of ``n`` words that occur ``least`` times or more: ``ids``, ``a`` (how often) and ``mark`` (a hash).

    ``shorter`` tells which runs of one word less may be frequent. Counters are merged by
    the upper ``blocks`` bits of their entries.
    """
    wide = C.widths(n, bits)
    blocks = min(blocks, wide[0])
    inner = (wide[0] - blocks, wide[1])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for data in (data for batch in batches for data in batch["ids"]):
            ids = np.frombuffer(data, np.uint32)
            if len(ids) < n:
                continue
            runs = np.lib.stride_tricks.sliding_window_view(ids, n)
            keep = (runs != 0).all(1)
            if shorter:
                may = shorter.may_have(_marks(ids, n - 1))
                keep &= may[1:] & may[:-1]
            left, right = C.permute(*C.pack(runs[keep].astype(np.uint64), bits), wide)
            left, right, counts = C.summed(left, right, np.ones(len(left), np.int64))
            block = (left >> np.uint64(inner[0])).astype(np.int64)
            edges = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)]), len(block))
            rows = [
                (block[a], *C.filter_of(left[a:b] & C._ones(inner[0]), right[a:b], counts[a:b], inner))
                for a, b in pairwise(edges)
            ]
            yield pd.DataFrame(rows, columns=["block", "size", "quotients", "lefts", "rights", "counts", "more"]).astype({"block": "int64", "size": "int64"})

    def merge(key: tuple, filters: pd.DataFrame) -> pd.DataFrame:
        entries = [C.entries_of(*row, inner) for row in filters.drop(columns="block").itertuples(index=False, name=None)]
        left, right, counts = C.summed(*(np.concatenate(x) for x in zip(*entries, strict=True)))
        keep = counts >= least
        left = left[keep] | np.uint64(key[0]) << np.uint64(inner[0])
        words = C.unpack(*C.permute(left, right[keep], wide, back=True), n, bits).astype(np.int64)
        marks = [_marks(row, n)[0] for row in words]
        return pd.DataFrame({"ids": pd.Series(list(words), dtype=object), "a": counts[keep], "mark": np.array(marks, np.int64)})

    filters = texts.mapInPandas(count, f"block long, {C.FILTER}")
    return filters.groupBy("block").applyInPandas(merge, "ids array<long>, a long, mark long")


def collocations(docs: DataFrame, least: int = 100, share: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most, best first.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are ignored. Texts
    are cut into pieces at punctuation and line breaks, and pieces into words at blanks;
    A-Z are lower-cased. A phrase has 2 to 5 words and occurs ``a`` >= ``least`` times.
    With ``n`` words in the language, a cut into parts that occur ``l`` and ``r`` times
    scores ``1000 * a * n / (l * r)``, rounded down; a phrase has the score of its lowest
    cut. A phrase goes if a longer one that holds it occurs at least ``share`` per cent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` for the
    ``top`` phrases of each language; ties go to the more frequent, then to the first by
    code point. Null and empty texts have no words; repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = stored(word_counts(docs), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(numbered(counted.where(F.col("n") >= least)), "numbered-words")
    size, every = words.agg(F.max("id")).first()[0] or 1, counted.agg(F.sum("n")).first()[0] or 1
    bits = max(2, int(size).bit_length())
    if bits > C.WORD_BITS:
        raise ValueError(f"More than {2**C.WORD_BITS} words occur {least} times or more. Raise the least number of occurrences.")
    texts = stored(_encoded(docs, words), "word-numbers")

    found = [words.select(F.array("id").cast("array<long>").alias("ids"), F.col("n").alias("a"))]
    shorter = None
    for n in range(2, LONGEST + 1):
        runs = stored(frequent_sequences(texts, n, least, bits, int(every // PORTION).bit_length(), shorter), "frequent-sequences")
        found.append(runs.select("ids", "a"))
        shorter = IdFilter(runs.select("mark"))
    known = reduce(DataFrame.union, found)
    phrases = reduce(DataFrame.union, found[1:])

    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), m -> transform(sequence(1, size(ids) - m + 1), i -> slice(ids, i, m))))")
    within = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("held"), "a").groupBy("held").agg(F.max("a").alias("longer"))
    kept = phrases.join(within, F.col("ids") == F.col("held"), "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))).select("ids", "a")

    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("ids", "a", "k", F.expr("slice(ids, 1, k)").alias("first"), F.expr("slice(ids, k + 1, size(ids))").alias("rest"))
    cuts = cuts.join(known.select(F.col("ids").alias("first"), F.col("a").alias("l")), "first").join(known.select(F.col("ids").alias("rest"), F.col("a").alias("r")), "rest")

    named = words.select("id", "lang", "word")
    spelt = kept.select("ids", F.posexplode("ids").alias("pos", "id")).join(named, "id").groupBy("ids").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "word"))), lambda x: x["word"]), " ").alias("phrase")
    )
    scored = cuts.join(spelt, "ids").join(totals, "lang")
    # Products may exceed 64 bits, the quotient does not: both parts occur at least as often as the phrase.
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alrn"}
    scored = scored.withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"]).withColumn("below", exact["l"] * exact["r"])
    best = scored.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
