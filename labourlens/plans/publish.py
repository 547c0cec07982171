"""End-to-end runs: the full transform with its checks and outputs, the BI feeds and the one-pager.

These are the jobs a data team schedules. Each writes its outputs under a target
folder and returns a DataFrame over what it produced.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labourlens.config import MIN_SALARY_COVERAGE_PCT
from labourlens.plans import premium, quality, reports
from labourlens.plans.transform import attach_skills, jobs_table, skills_table, tag_postings
from labourlens.sources import exports as X
from labourlens.plans.postings import null_id_postings
from labourlens.sources.landing import page_metadata, read_pages, rejected_pages, scan_landing_dir

log = logging.getLogger(__name__)


@dataclass
class TransformResult:
    jobs: DataFrame
    job_skills: DataFrame
    rejected: DataFrame
    sanity: dict
    below_coverage: bool


def run_transform(files: DataFrame, rates: DataFrame, target: str,
                  min_coverage_pct: float = MIN_SALARY_COVERAGE_PCT, pages: DataFrame | None = None,
                  tagged: DataFrame | None = None) -> TransformResult:
    """Pages to tables, with every step of a production run.

    The pages are parsed once, into ``target/pages``; all steps read that table.

    1. Rejected files (well-named, not valid JSON) are written to ``target/rejected``
       so they can be fetched again; names that are not page files go to ``target/skipped``.
       Without any posting the run stops with an error and leaves the tables alone.
       Postings without an id are written to ``target/quarantine`` for audit.
    2. The tagged jobs are materialised once as Parquet under ``target/jobs`` (partitioned
       by country) and ``target/job_skills``; overwrite mode makes a rerun give the same state.
    3. CSV copies go to ``target/csv/jobs`` and ``target/csv/job_skills``.
    4. The sanity report and the coverage gate run on the written tables; a coverage
       below the threshold logs a warning, and the tables stay written.

    ``pages`` (from ``read_pages``) and ``tagged`` (the tagged jobs) may be given if they
    are already stored for these files; otherwise they are written once to
    ``target/pages`` and ``target/tagged``.
    """
    spark = files.sparkSession
    base = target.rstrip("/")
    page_metadata(files).where("NOT name_ok").select("file_name").write.mode("overwrite").parquet(f"{base}/skipped")
    if pages is None:
        read_pages(files).write.mode("overwrite").parquet(f"{base}/pages")
        pages = spark.read.parquet(f"{base}/pages")
    rejected_pages(pages).write.mode("overwrite").parquet(f"{base}/rejected")
    postings = pages.where("pos IS NOT NULL")
    if postings.isEmpty():
        raise ValueError("There is nothing to load: no page file holds a posting. The tables stay as they were.")
    write_quarantine(null_id_postings(postings).dropDuplicates(["file_name", "pos"]), f"{base}/quarantine")
    if tagged is None:
        tag_postings(postings, rates).write.mode("overwrite").parquet(f"{base}/tagged")
        tagged = spark.read.parquet(f"{base}/tagged")
    X.replace_tables(jobs_table(tagged), skills_table(tagged), base)
    jobs, job_skills = X.read_tables(spark, base)
    X.write_csv(jobs, f"{base}/csv/jobs")
    X.write_csv(job_skills, f"{base}/csv/job_skills")
    sanity_row = quality.sanity_report(attach_skills(jobs, job_skills)).first().asDict()
    log.info("Sanity report: %s", sanity_row)
    gate = quality.coverage_gate(jobs, min_coverage_pct).first()
    below = quality.warn_if_below(gate, min_coverage_pct)
    return TransformResult(jobs, job_skills, spark.read.parquet(f"{base}/rejected"), sanity_row, below)


def transform_folder(rates: DataFrame, json_dir: str, target: str) -> TransformResult:
    """``run_transform`` on the ``*.json`` files that lie directly in a folder, each read whole."""
    return run_transform(scan_landing_dir(rates.sparkSession, json_dir), rates, target)


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Write the postings dropped for lacking an id (file, position, country, phrase, title)."""
    quarantined.write.mode("overwrite").parquet(path)


def write_resume_plan(grid: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Write the per-list page audit and the pending request list under ``target``; return the list.

    ``target/page_audit`` holds the audit of landed pages per (country, phrase) and
    ``target/pending`` the grid pages still to request with their file names.
    """
    from labourlens.plans.fetch import page_audit, plan_fetch_resume
    from labourlens.sources.landing import page_stats

    base = target.rstrip("/")
    page_audit(page_stats(files)).write.mode("overwrite").parquet(f"{base}/page_audit")
    plan_fetch_resume(grid, files).write.mode("overwrite").parquet(f"{base}/pending")
    pending = files.sparkSession.read.parquet(f"{base}/pending")
    return pending.orderBy("country", "search_query", "page")


def write_daily_fetches(grid: DataFrame, files: DataFrame, yields: DataFrame, target: str) -> DataFrame:
    """Write each day's request list to a folder of its own under ``target``; return all of them in order.

    Pages that landed damaged are requested again. ``yields`` comes from ``phrase_yield``.
    """
    from labourlens.plans.fetch import outstanding_pages, plan_daily_fetches

    plan = plan_daily_fetches(outstanding_pages(grid, files), yields)
    plan.write.mode("overwrite").partitionBy("fetch_day").parquet(target)
    return files.sparkSession.read.schema(plan.schema).parquet(target).select(*plan.columns).orderBy("call_no")


def publish_exports(tagged: DataFrame, target: str) -> DataFrame:
    """Write the three BI feeds as CSV under ``target`` and return the long skills export read back.

    ``target/jobs`` holds the flat jobs export, ``target/skills_long`` the (job_id, skill,
    country) rows and ``target/skill_premium`` the premium table.
    """
    spark = tagged.sparkSession
    base = target.rstrip("/")
    X.write_csv(X.export_jobs(jobs_table(tagged)), f"{base}/jobs")
    X.write_csv(X.skills_long(tagged), f"{base}/skills_long")
    X.write_csv(premium.skill_premium(tagged), f"{base}/skill_premium")
    return X.read_csv(spark, f"{base}/skills_long", X.SKILLS_LONG_SCHEMA)


def read_exports(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The jobs export and the long skills export, read back with explicit schemas."""
    base = target.rstrip("/")
    return (
        X.read_csv(spark, f"{base}/jobs", X.JOBS_EXPORT_SCHEMA),
        X.read_csv(spark, f"{base}/skills_long", X.SKILLS_LONG_SCHEMA),
    )


@dataclass
class OnePager:
    headline: DataFrame
    country_pivot: DataFrame
    postings_by_country: DataFrame
    skill_pivot: DataFrame


def build_onepager(spark: SparkSession, exports_dir: str) -> OnePager:
    """The one-pager's figures from the exports read back: headline row, pivots and chart series."""
    jobs, skills = read_exports(spark, exports_dir)
    return OnePager(
        headline=reports.headline_figures(jobs, skills),
        country_pivot=reports.country_pivot(jobs),
        postings_by_country=reports.postings_by_country(jobs),
        skill_pivot=reports.skill_pivot(skills),
    )
