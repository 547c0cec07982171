"""Folding newly landed pages into existing tables by upsert.

The existing tables are ``jobs``, ``job_skills`` and ``kept`` (id, file_name, pos:
the provenance of each job's kept copy, written by the transform). A new copy of
an id replaces the kept one only when its ``(file_name, pos)`` sorts first; it then
replaces every column and all of the posting's tags. New ids are inserted and
nothing else changes, so merging the same batch twice is a no-op.

Only the batch and the narrow provenance table are shuffled on ``id``; rows of
untouched jobs pass through an anti join. Tagged jobs are stored once before they are
split into the three tables, so that pages are parsed and texts scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.llm.tables import stored
from labourlens.plans.transform import JOBS_COLUMNS, SKILLS_COLUMN
from labourlens.streaming.upserts import jobs_from_copies, kept_copies


@dataclass
class JobTables:
    jobs: DataFrame
    job_skills: DataFrame
    kept: DataFrame


def tables_from_tagged(tagged_with_provenance: DataFrame) -> JobTables:
    """Split a tagged jobs frame with ``file_name, pos`` into the three tables."""
    t = tagged_with_provenance
    return JobTables(
        jobs=t.select(*JOBS_COLUMNS),
        job_skills=t.select(F.col("id").alias("job_id"), F.explode(SKILLS_COLUMN).alias("skill")),
        kept=t.select("id", "file_name", "pos"),
    )


def build_tables(files: DataFrame, rates: DataFrame) -> JobTables:
    """The three tables from landed files (a full rebuild)."""
    return tables_from_tagged(stored(jobs_from_copies(kept_copies(files), rates), "tagged"))


def write_tables(tables: JobTables, target: str) -> None:
    base = target.rstrip("/")
    tables.jobs.write.mode("overwrite").partitionBy("country").parquet(f"{base}/jobs")
    tables.job_skills.write.mode("overwrite").parquet(f"{base}/job_skills")
    tables.kept.write.mode("overwrite").parquet(f"{base}/kept")


def read_tables(spark: SparkSession, target: str) -> JobTables:
    base = target.rstrip("/")
    return JobTables(
        jobs=spark.read.parquet(f"{base}/jobs").select(*JOBS_COLUMNS),
        job_skills=spark.read.parquet(f"{base}/job_skills"),
        kept=spark.read.parquet(f"{base}/kept"),
    )


def merge_pages(existing: JobTables, new_files: DataFrame, rates: DataFrame) -> JobTables:
    """Upsert the postings of ``new_files`` into ``existing``; returns the merged tables, which the caller writes."""
    candidates = kept_copies(new_files)
    old = existing.kept.select(
        "id", F.col("file_name").alias("_old_file"), F.col("pos").alias("_old_pos")
    )
    winners = candidates.join(old, "id", "left").filter(
        F.col("_old_file").isNull()
        | (F.struct("file_name", "pos") < F.struct(F.col("_old_file").alias("file_name"), F.col("_old_pos").alias("pos")))
    ).drop("_old_file", "_old_pos")
    fresh = tables_from_tagged(stored(jobs_from_copies(winners, rates), "merge-tagged"))
    replaced = fresh.kept.select("id")
    return JobTables(
        jobs=existing.jobs.join(replaced, "id", "left_anti").unionByName(fresh.jobs),
        job_skills=existing.job_skills.join(
            replaced.withColumnRenamed("id", "job_id"), "job_id", "left_anti"
        ).unionByName(fresh.job_skills),
        kept=existing.kept.join(replaced, "id", "left_anti").unionByName(fresh.kept),
    )
