"""Employers as entities: the spellings of one name united.

Names are compared by a key without case, accents, punctuation and legal form. A rare key
that is one letter off a far more frequent one is taken for a misspelling of it. Such
keys are found by what is left of both when one letter is dropped, so no name is compared
with all others.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Endings that name a company's legal form.
LEGAL_FORMS = ("ag", "bv", "co", "gmbh", "inc", "kg", "limited", "llc", "ltd", "nv", "plc", "sa", "sarl", "sas", "sl", "spa", "srl")
#: Letters from which a key may be a misspelling, and how many times more postings the right one has.
LEAST_LETTERS, TIMES_MORE = 8, 10
#: Misspellings of misspellings are followed up to 2 to this power steps; postings grow tenfold with each step.
_STEPS = 5


def employer_key(name: str) -> str:
    """The part of an employer's name that tells it from others; empty if it has no letter or digit."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) not in ("Mn", "Mc", "Me") and c not in ".'’‘ʼ`´")
    words = re.sub(r"[\W_]+", " ", unicodedata.normalize("NFC", plain)).split()
    while len(words) > 1 and words[-1] in LEGAL_FORMS:
        words.pop()
    return " ".join(words)


def _misspellings(keys: DataFrame) -> DataFrame:
    """Keys that are one letter off a far more frequent one: ``key`` and ``right_key``."""
    dropped = F.expr("transform(sequence(1, length(key)), i -> concat(substring(key, 1, i - 1), substring(key, i + 1)))")
    left = keys.select("key", "n", F.explode(F.array_distinct(F.concat(F.array("key"), dropped))).alias("left"))
    rare = left.where(F.length("key") >= LEAST_LETTERS)
    right = left.select(F.col("key").alias("right_key"), F.col("n").alias("right_n"), "left")
    pairs = rare.join(right, "left").where((F.col("right_n") >= TIMES_MORE * F.col("n")) & (F.levenshtein("key", "right_key") == 1))
    return pairs.groupBy("key").agg(F.min(F.struct(-F.col("right_n"), "right_key"))["right_key"].alias("right_key"))


def resolve_employers(jobs: DataFrame) -> DataFrame:
    """Every spelling of an employer's name with the employer that it stands for.

    ``jobs`` has ``company``. Returns ``company`` (as written), ``n_postings``,
    ``employer`` (its most frequent spelling, ties by code point) and
    ``employer_postings`` (those under all its spellings). A name without letters and
    digits stays alone.
    """

    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.map(employer_key)

    names = jobs.where("company IS NOT NULL").groupBy("company").agg(F.count("*").alias("n_postings")).withColumn("key", key("company"))
    names = names.withColumn("key", F.when(F.col("key") == "", F.concat(F.lit("\u0000"), "company")).otherwise(F.col("key")))
    keys = names.where(~F.col("key").startswith("\u0000")).groupBy("key").agg(F.sum("n_postings").alias("n"))
    links = _misspellings(keys)
    for _ in range(_STEPS):
        further = links.select(F.col("key").alias("right_key"), F.col("right_key").alias("further"))
        links = links.join(further, "right_key", "left").select("key", F.coalesce("further", "right_key").alias("right_key"))
    united = names.join(links, "key", "left").withColumn("entity", F.coalesce("right_key", "key"))
    best = united.groupBy("entity").agg(F.min(F.struct(-F.col("n_postings"), "company"))["company"].alias("employer"), F.sum("n_postings").alias("employer_postings"))
    return united.join(best, "entity").select("company", "n_postings", "employer", "employer_postings")
