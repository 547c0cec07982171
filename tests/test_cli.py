"""The command line, from JSON files to tables and query results, and how often queries read their input."""

from __future__ import annotations

import os

from labourlens import queries
from labourlens.__main__ import main
from labourlens.sources.landing import explode_results
from tests.conftest import data_dir
from tests.pages import page, posting


def test_from_json_files_to_tables(spark, scratch_dir):
    # Made-up pages: one with two postings, one cut off mid-write.
    raw, tables, target = (f"{scratch_dir}/{name}" for name in ("raw", "tables", "out"))
    os.makedirs(raw)
    results = [posting("1", "Junior SQL analyst", salary_min=1000, salary_max=3000), posting("2", "Clerk")]
    for name, content in (("gb_data_analyst_p1.json", page(results)), ("gb_data_analyst_p2.json", '{"results": [')):
        with open(f"{raw}/{name}", "w", encoding="utf-8") as file:
            file.write(content)
    for _ in range(2):  # taking the same files in again changes nothing
        assert main(["ingest", raw, tables, "--rate", "gb=1.5"]) == 0
        assert main(["transform", tables, target]) == 0
        jobs = {r["id"]: (r["salary_eur"], r["is_junior"]) for r in spark.read.parquet(f"{target}/jobs").collect()}
        assert jobs == {"1": (3000.0, True), "2": (None, False)}
        assert [r["file_name"] for r in spark.read.parquet(f"{target}/rejected").collect()] == ["gb_data_analyst_p2.json"]
    assert queries.explode_results(spark, tables).count() == 2


def test_repeated_files_are_parsed_once(spark):
    folder = data_dir("odd")
    plan = queries.explode_results(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Sort " not in plan
    once = {tuple(r) for r in queries.explode_results(spark, folder).collect()}
    assert once == {tuple(r) for r in explode_results(queries.page_files(spark, folder)).collect()}


def test_premium_reads_jobs_once(spark):
    premium = queries.skill_premium_by_country(spark, data_dir("sf0.01"))
    assert all("/salary-histogram-" in path for path in premium.inputFiles())  # what one pass over the jobs wrote
