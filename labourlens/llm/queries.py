"""The training-data jobs as queries over a folder of Parquet tables.

Each function takes a session and the folder and returns the result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.llm import (
    collocations,
    decontamination,
    language_model,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    ranked_search,
    toxicity,
    url_rules,
    vector_search,
)

#: Which hosts and paths may be crawled.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, by inner product of 1/256 steps, of every fiftieth embedding among all."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    return vector_search.search(vectors, vectors.where("vec_id % 50 = 0"), 5)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or nearly, with the place of the passage."""
    return decontamination.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2 and 1 takes from every document."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents"), (5, 2, 1), 3)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups at 85 per cent of shared three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), 3, 85)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = toxicity.score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def stated_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known licences that documents are or state."""
    return licences.find_licences(_table(spark, sf_dir, "documents"), licences.known_licences(spark))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's verdict under the crawl rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, sf_dir, "pages"), rules)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and a digest of what patterns find, and all spans."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    counts = [F.regexp_count("pattern_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")


def quality_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much better a model of all documents labelled good predicts each document than one of all documents."""
    docs = _table(spark, sf_dir, "documents")
    good = _table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return language_model.score_against_own(docs, good)


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because at least five documents share them, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(_table(spark, sf_dir, "documents"), 40, 5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def top_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, sf_dir, "documents"), 100, 100, 2000)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item, by the terms that they share."""
    return ranked_search.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), 20)
