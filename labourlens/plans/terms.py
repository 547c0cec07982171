"""Tagging postings from a table of terms that users maintain.

A fixed dictionary is searched with one pattern; thousands of terms would make that
pattern ever slower. Here runs of words from the texts are looked up by a hash join, so
the cost hardly grows with the number of terms, and only what is found is compared
character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlens.functions.text import WHITESPACE_CLASS, WORD_CHAR, WORD_END, WORD_START, blank_to_null
from labourlens.plans.transform import search_text

#: Words of a run that is looked up, at most; longer terms are looked up by their first words.
LONGEST_RUN = 8
#: Hashes of terms that every task holds at most, to tell which runs of words are worth moving.
KNOWN_EVERYWHERE = 2_000_000
_WORD = WORD_CHAR + "+"
_SIGN = "[^\\p{L}\\p{N}_" + WHITESPACE_CLASS + "]"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def tag_from_terms(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per job and term that its title or description mentions: ``job_id``, ``term``.

    ``jobs`` has ``id``, ``title`` and ``description``; the first column of ``terms`` holds
    any number of terms of any length. Case is ignored, and so is white space around a
    term. A term is mentioned where the text has it character for character, with no
    letter, digit or underscore right before or after: ``c++`` in "(C++)", but ``data
    analyst`` not in "Data Analysts". Overlapping terms all count. Null and blank terms
    never do, and a job's rows do not repeat.
    """
    known = terms.select(F.lower(blank_to_null(F.col(terms.columns[0]))).alias("term")).dropna().distinct()
    # Runs of words tell most terms apart; those without any word go by their first sign.
    known = known.withColumn("words", _words(F.col("term"))).withColumn("run", F.least(F.size("words"), F.lit(LONGEST_RUN)))
    first = F.when(F.col("run") > 0, F.xxhash64(F.slice("words", 1, F.col("run")))).otherwise(F.xxhash64(F.substring("term", 1, 1)))
    known = known.select("term", "run", first.alias("key"))
    lengths = sorted(row["run"] for row in known.select("run").distinct().collect())  # at most LONGEST_RUN + 1 numbers

    texts = jobs.where("id IS NOT NULL").select("id", F.lower(search_text(F.col("title"), F.col("description"))).alias("text"))
    words, none = F.col("words"), F.array().cast("array<long>")

    def runs(n: int) -> Column:
        """A hash of every run of ``n`` words in the text."""
        each = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.xxhash64(F.slice(words, i, n)))
        return F.when(F.size(words) >= n, each).otherwise(none)

    keys = [none, *(runs(n) for n in lengths if n)]
    if 0 in lengths:
        keys.append(F.transform(F.regexp_extract_all("text", F.lit(_SIGN), F.lit(0)), lambda sign: F.xxhash64(sign)))
    looked_up = texts.withColumn("words", _words(F.col("text"))).select("id", F.explode(F.array_distinct(F.concat(*keys))).alias("key"))
    # A text has hundreds of runs and few terms. Sizes guessed from the compressed texts would have
    # Spark gather all runs, or all texts, on the driver; so each join says how it is done.
    hashes = known.select("key").distinct()
    if hashes.count() <= KNOWN_EVERYWHERE:
        looked_up = looked_up.join(F.broadcast(hashes), "key", "left_semi")
    found = looked_up.hint("merge").join(known.select("term", "key"), "key").groupBy("id").agg(F.collect_set("term").alias("terms"))

    def mentions(term: Column) -> Column:
        literal = F.concat(F.lit("\\Q"), F.replace(term, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        return F.regexp_like("text", F.concat(F.lit(WORD_START), literal, F.lit(WORD_END)))

    # The terms of a job are those that its own text may hold, so the list stays small.
    both = texts.hint("merge").join(found, "id").select("id", "text", F.explode("terms").alias("term"))
    return both.where(mentions(F.col("term"))).select(F.col("id").alias("job_id"), "term").distinct()
