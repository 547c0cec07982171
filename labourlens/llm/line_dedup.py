"""Lines that many documents share, such as menus and notices, dropped from all documents but one.

Every document's lines are normalised and hashed, documents are counted per hash, and the
lines of frequent hashes are dropped by their position in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlens.llm.tables import stored

#: Stripped from both ends of a line before comparing.
WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shared lines up to this number are sent to every task; more are joined by a shuffle.
FEW = 200_000
#: Parts that each shared line's rows are dealt to in that shuffle, as one line may be in a third of all documents.
PARTS = 16


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """A line without outer white space, A-Z lower-cased."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    # For ASCII text, the built-in lower-casing gives the same and is much faster.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def _hashes(key: Column) -> list[Column]:
    """128 bits, so that different lines of a very large corpus do not meet."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def shared_lines(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """Hashes (``h1``, ``h2``) of the lines found in ``least_docs`` documents or more, with the largest id holding each (``last_id``)."""
    keys = F.array_distinct(F.transform(_lines(F.col("text")), _key))
    held = docs.select("doc_id", F.explode(keys).alias("key")).where(F.char_length("key") >= least_chars)
    counts = held.select("doc_id", *_hashes(F.col("key"))).groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_id"))
    return counts.where(F.col("n") >= least_docs).drop("n")


def drop_shared_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """Every document without the lines that it shares with many others.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. A line of
    at least ``least_chars`` characters that ``least_docs`` documents or more hold goes,
    each time it occurs, except from the document with the largest id. Lines are compared
    without outer white space and with A-Z lower-cased; what stays is left as it was.

    Returns a row per input row: ``doc_id``, ``text`` (the lines that stay, joined by line
    breaks), ``n_lines`` (before) and ``n_dropped``. A null or empty text is one empty line.
    Each row counts as a document, also where rows share an id; a row without id never
    keeps a shared line unless no document with an id has it.
    """
    shared = stored(shared_lines(docs, least_chars, least_docs), "shared-lines")
    copy = F.xxhash64("text")
    placed = docs.select("doc_id", copy.alias("copy"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    placed = placed.select("doc_id", "copy", "pos", _key(F.col("line")).alias("key")).where(F.char_length("key") >= least_chars)
    placed = placed.select("doc_id", "copy", "pos", *_hashes(F.col("key")))
    if shared.count() <= FEW:
        found = placed.join(F.broadcast(shared), ["h1", "h2"])
    else:
        dealt = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        found = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(PARTS)).cast("int")).join(dealt, ["h1", "h2", "part"])
    # Rows that agree in id and text lose the same lines, so that a position says which.
    gone = found.where(~F.col("doc_id").eqNullSafe(F.col("last_id"))).groupBy(F.col("doc_id").alias("of_id"), F.col("copy").alias("of_copy"))
    gone = stored(gone.agg(F.collect_set("pos").alias("gone")), "dropped-lines")

    both = docs.select("doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("of_id")) & (copy == F.col("of_copy")), "left")
    lines = _lines(F.col("text"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.transform(stay, lambda i: F.get(F.col("lines"), i)), "\n"))
    both = both.withColumn("lines", F.when(F.col("gone").isNotNull(), lines))
    return both.select(
        "doc_id", text.alias("text"), F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
