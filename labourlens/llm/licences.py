"""Licence scan by digest: texts that say the same in canonical form have the same digest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.llm.licence_texts import EQUIVALENT, KNOWN, full_texts

#: How the text after a copyright clause may begin.
_OPENING = (
    r"\b(?:permission is hereby|permission to use|redistribution and use|everyone is permitted|licen[sc]ed under|released under"
    r"|this (?:work|program|software|source code form) is|all rights reserved)"
)
#: A copyright mark; the words after it would make it part of a licence's own sentences.
_MARK = (
    r"(?:copyright[ \t]*(?:©|\(c\))|©|copyright:?[ \t]+(?!(?:notice|holder|owner|law|licen|statement|disclaimer|interest|infringe|and|or|on|in|is|to)\b|licen)"
    r"|\(c\)[ \t]*(?!you must|the licen|under patent|representations))"
)
#: Clauses that state who holds the copyright: at the start of a line up to the sentence's or line's end
#: or an opening, and elsewhere only between a year and an opening.
COPYRIGHT_CLAUSES = (
    rf"(?m)^[^\p{{L}}\n©(]*{_MARK}[^\n]*?(?:(?<!\b(?:inc|ltd|co|corp|jr|sr|dr|st|\p{{L}}))\.(?=[ \t]+[^\s])|(?={_OPENING})|$)",
    rf"(?:copyright[ \t]*)?(?:©|\(c\)|copyright)[ \t]*(?:19|20)[0-9]{{2}}[^\n]{{0,200}}?(?={_OPENING})",
    r"\ball rights reserved\b",
)


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, as an array.

    Lower case, equivalent spellings made one, punctuation and runs of white space
    read as one space; copyright clauses are left out, and blank lines become empty.
    """
    plain = reduce(lambda found, clause: F.regexp_replace(found, clause, ""), COPYRIGHT_CLAUSES, F.lower(text))
    plain = reduce(lambda found, same: F.regexp_replace(found, *same), EQUIVALENT, plain)
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def whole_text(lines: Column) -> Column:
    """Canonical lines as one text, so that line breaks do not matter."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def known_licences(spark: SparkSession) -> DataFrame:
    """The known licences as (``licence``, ``text``), each text also with all its lines run together."""
    texts = [*KNOWN, *full_texts()]
    return spark.createDataFrame(texts + [(name, " ".join(text.split())) for name, text in texts], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The known licences that a document is or states.

    ``docs`` needs ``doc_id`` and ``text``, ``known`` has ``licence`` and ``text``.
    The document's entire text and each of its entire lines are looked up by the
    digest of their canonical form. Returns one row per document and licence:
    ``doc_id``, ``licence``, ``entire`` (whether it is the document's whole text).
    Null and empty texts state nothing; rows that share an id count as one document.
    """
    digests = known.select("licence", F.sha2(whole_text(canonical_lines(F.col("text"))), 256).alias("digest"))
    digests = digests.where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct()
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    units = lines.select("doc_id", F.explode(F.array_append(
        F.transform(F.array_distinct("lines"), lambda line: F.struct(F.sha2(line, 256).alias("digest"), F.lit(False).alias("entire"))),
        F.struct(F.sha2(whole_text(F.col("lines")), 256).alias("digest"), F.lit(True).alias("entire")),
    )).alias("unit")).select("doc_id", "unit.*")
    return units.join(digests, "digest").groupBy("doc_id", "licence").agg(F.max("entire").alias("entire"))
