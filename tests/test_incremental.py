"""Streaming maintenance and batch upserts equal a full rebuild."""

from __future__ import annotations

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from labourlens import queries as Q
from labourlens.plans import fetch as Fe
from labourlens.plans import transform as T
from labourlens.sources import landing as L
from labourlens.streaming import merge, upserts
from labourlens.streaming.sources import parquet_batches_stream
from tests.conftest import data_dir
from tests.pages import files_df, page, posting, rates_df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land(files, landing, n):
    ts = F.col("landed_at").cast("double")
    ordered = files.withColumn("_b", F.ntile(n).over(Window.orderBy(ts, "file_name")))
    for i in range(1, n + 1):
        yield ordered.filter(F.col("_b") == i).drop("_b")


def _run_in_slices(spark, files, base, start, n=3):
    landing, checkpoint = f"{base}/landing", f"{base}/checkpoint"
    for i, part in enumerate(_land(files, landing, n)):
        part.write.mode("overwrite").parquet(f"{landing}/slice-{i}")
        queries = start(parquet_batches_stream(spark, f"{landing}/*"), checkpoint)
        for q in queries if isinstance(queries, tuple) else (queries,):
            q.awaitTermination()


def test_stream_transform_equals_batch(spark, scratch_dir):
    d = data_dir("odd")
    files = Q.page_files(spark, d)
    rates = Q.currency_rates(spark, d)
    root = f"{scratch_dir}/tables"
    _run_in_slices(spark, files, scratch_dir, lambda s, c: upserts.start_jobs_stream(s, rates, root, c))
    tagged = T.build_tagged_jobs(files, rates)
    assert _rows(upserts.current_jobs(spark, root)) == _rows(T.jobs_table(tagged))
    assert _rows(upserts.current_job_skills(spark, root)) == _rows(T.skills_table(tagged))
    rejected = spark.read.parquet(f"{root}/rejected").select("file_name").distinct()
    assert _rows(rejected) == _rows(L.split_corrupt_pages(files).select("file_name"))


def test_late_copy_moves_posting(spark, scratch_dir):
    # A made-up posting first lands in gb, then a copy with a smaller file name lands in de.
    early = files_df(spark, [("gb_data_analyst_p1.json", page([posting("7", title="Junior Analyst")]), datetime.datetime(2026, 6, 1))])
    late = files_df(spark, [("de_data_analyst_p1.json", page([posting("7", title="Analyst")]), datetime.datetime(2026, 6, 30))])
    base = f"{scratch_dir}/late"
    landing, checkpoint, root = f"{base}/landing", f"{base}/checkpoint", f"{base}/state"
    for i, part in enumerate([early, late, early]):
        part.write.mode("overwrite").parquet(f"{landing}/slice-{i}")
        upserts.start_overview_stream(parquet_batches_stream(spark, f"{landing}/*"), root, checkpoint).awaitTermination()
        got = {r["country"]: r["total_jobs"] for r in spark.read.parquet(f"{root}/overview").collect()}
        assert got == ({"gb": 1} if i == 0 else {"de": 1})


def test_stream_demand_takes_back_tags(spark, scratch_dir):
    # Made-up postings: copies with smaller file names land later, with other tags, with none, and in another country.
    landings = [
        ("gb_x_p5.json", page([posting("1", title="SQL and Python"), posting("2", title="SQL"), posting("3")])),
        ("gb_x_p4.json", page([posting("1", title="SQL and Tableau")])),
        ("gb_x_p3.json", page([posting("2", title="Analyst")])),
        ("gb_x_p5.json", page([posting("1", title="SQL and Python"), posting("2", title="SQL"), posting("3")])),
        ("de_x_p1.json", page([posting("1", title="Python")])),
    ]
    want = [
        {("gb", "sql"): (2, 3), ("gb", "python"): (1, 3)}, {("gb", "sql"): (2, 3), ("gb", "tableau"): (1, 3)},
        {("gb", "sql"): (1, 3), ("gb", "tableau"): (1, 3)}, {("gb", "sql"): (1, 3), ("gb", "tableau"): (1, 3)},
        {("de", "python"): (1, 1)},
    ]
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    for i, file in enumerate(landings):
        files_df(spark, [file]).write.parquet(f"{landing}/slice-{i}")
        upserts.start_demand_stream(parquet_batches_stream(spark, f"{landing}/*"), root, f"{scratch_dir}/checkpoint").awaitTermination()
        got = {(r.country, r.skill): (r.skill_job_count, r.country_job_count) for r in spark.read.parquet(f"{root}/demand").collect()}
        assert got == want[i]


def test_merge_equals_rebuild_and_is_idempotent(spark, scratch_dir):
    d = data_dir("odd")
    files = Q.page_files(spark, d)
    rates = Q.currency_rates(spark, d)
    cut = F.lit("2026-06-20T00:00:00Z").cast("timestamp")
    old, new = files.filter(F.col("landed_at") < cut), files.filter(F.col("landed_at") >= cut)
    merge.write_tables(merge.build_tables(old, rates), f"{scratch_dir}/v0")
    once = merge.merge_pages(merge.read_tables(spark, f"{scratch_dir}/v0"), new, rates)
    merge.write_tables(once, f"{scratch_dir}/v1")
    twice = merge.merge_pages(merge.read_tables(spark, f"{scratch_dir}/v1"), new, rates)
    full = merge.build_tables(files, rates)
    v1 = merge.read_tables(spark, f"{scratch_dir}/v1")
    assert _rows(v1.jobs) == _rows(full.jobs)
    assert _rows(v1.job_skills) == _rows(full.job_skills)
    assert _rows(twice.jobs) == _rows(v1.jobs) and _rows(twice.job_skills) == _rows(v1.job_skills)


def test_plan_fetch_resume_small(spark):
    grid = spark.createDataFrame(
        [("it", "Data Analyst", 4, 2), ("gb", "BI developer!", 3, 2)],
        "country string, search_query string, max_pages long, results_per_page long",
    )
    files = files_df(spark, [
        ("it_data_analyst_p1.json", page([posting("1"), posting("2")])),
        ("it_data_analyst_p2.json", page([posting("3")])),  # short: the list ends at page 2
        ("gb_bi_developer_p2.json", "{cut"),  # landed but corrupt: done, not an end
        ("gb_bi_developer_p012.json", page([])),  # not the grid's name for page 12
    ])
    got = [(r["country"], r["page"], r["file_name"]) for r in Fe.plan_fetch_resume(grid, files).collect()]
    assert got == [("gb", 1, "gb_bi_developer_p1.json"), ("gb", 3, "gb_bi_developer_p3.json")]


def test_json_folder_stream_feeds_jobs(spark, scratch_dir):
    import os

    from labourlens.streaming.sources import json_folder_stream

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    batches = [
        {"gb_data_analyst_p1.json": page([posting("1", title="Junior analyst"), posting("2")])},
        {"de_data_analyst_p1.json": page([posting("1", title="Analyst, SQL")]), "de_data_analyst_p2.json": "{cut"},
    ]
    rates = rates_df(spark)
    root, checkpoint = f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint"
    for batch in batches:
        for name, content in batch.items():
            with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
                fh.write(content)
        for q in upserts.start_jobs_stream(json_folder_stream(spark, landing), rates, root, checkpoint):
            q.awaitTermination()
    want = T.build_tagged_jobs(L.scan_landing_dir(spark, landing), rates)
    assert _rows(upserts.current_jobs(spark, root)) == _rows(T.jobs_table(want))
    got = {r["id"]: r for r in upserts.current_jobs(spark, root).collect()}
    assert got["1"]["country"] == "de" and got["1"]["title"] == "Analyst, SQL"
    assert _rows(upserts.current_job_skills(spark, root)) == _rows(T.skills_table(want))
    assert [r["file_name"] for r in spark.read.parquet(f"{root}/rejected").collect()] == ["de_data_analyst_p2.json"]


def test_compact_keeps_the_current_view(spark, scratch_dir):
    d = data_dir("odd")
    files = Q.page_files(spark, d)
    rates = Q.currency_rates(spark, d)
    root = f"{scratch_dir}/tables"
    _run_in_slices(spark, files, scratch_dir, lambda s, c: upserts.start_jobs_stream(s, rates, root, c), n=2)
    upserts.compact(spark, root, f"{scratch_dir}/base")
    base = spark.read.parquet(f"{scratch_dir}/base")
    assert base.count() == base.select("id").distinct().count()
    assert _rows(base.select(*T.JOBS_COLUMNS)) == _rows(upserts.current_jobs(spark, root))


def test_stream_medians_take_replaced_salaries_back(spark, scratch_dir):
    def landed(*pages):
        return files_df(spark, [(name, page(results)) for name, results in pages])

    rates, root, landing = rates_df(spark), f"{scratch_dir}/state", f"{scratch_dir}/landing"
    seen = []
    for i, files in enumerate([
        landed(("it_a_p5.json", [posting("1", salary_min=10), posting("2", salary_min=30), posting("3")]), ("nl_a_p1.json", [posting("4", salary_min=5)])),
        landed(("it_a_p4.json", [posting("2", "Junior", salary_min=50)]), ("it_a_p3.json", [posting("4")])),  # 2 pays more, 4 leaves nl
        landed(("it_a_p1.json", [posting("1"), posting("2")]), ("it_a_p5.json", [posting("1", salary_min=10)])),  # no salary left
    ]):
        files.write.parquet(f"{landing}/{i}")
        upserts.start_medians_stream(parquet_batches_stream(spark, f"{landing}/*"), rates, root, f"{scratch_dir}/checkpoint").awaitTermination()
        rows = spark.read.parquet(f"{root}/medians").orderBy("country").collect()
        seen.append([(r.country, r.median_salary_eur_all, r.median_salary_eur_junior, r.n_with_salary) for r in rows])
    assert seen == [[("it", 20, None, 2), ("nl", 5, None, 1)], [("it", 30, 50, 2)], [("it", None, None, 0)]]


def test_copy_changes_are_the_same_when_a_batch_runs_again(spark, scratch_dir):
    # Made-up copies: posting 1 is replaced by one that sorts first, posting 2 is not, posting 3 is new.
    def landed(*rows):
        return spark.createDataFrame(rows, "id string, file_name string, pos long, country string")

    first = landed(("1", "gb_p2", 0, "gb"), ("2", "gb_p2", 1, "gb"), ("2", "gb_p2", 3, "nl"))
    second = landed(("1", "de_p1", 5, "de"), ("1", "gb_p1", 0, "gb"), ("2", "gb_p2", 1, "gb"), ("3", "it_p1", 0, None))
    changes = upserts.copy_changes(first, scratch_dir, 0, spark)
    assert {tuple(row) for row in changes.collect()} == {("gb_p2", 0, "gb", 1), ("gb_p2", 1, "gb", 1)}
    for _ in range(2):
        changes = upserts.copy_changes(second, scratch_dir, 1, spark)
        assert {tuple(row) for row in changes.collect()} == {("de_p1", 5, "de", 1), ("gb_p2", 0, "gb", -1), ("it_p1", 0, None, 1)}


def test_count_streams_hold_no_posting_in_memory(spark, scratch_dir):
    files_df(spark, [("gb_x_p1.json", page([posting("1", title="SQL")]))]).write.parquet(f"{scratch_dir}/landing/0")
    stream = parquet_batches_stream(spark, f"{scratch_dir}/landing/*")
    starts = {
        "overview": upserts.start_overview_stream, "demand": upserts.start_demand_stream,
        "medians": lambda files, *folders: upserts.start_medians_stream(files, rates_df(spark), *folders),
    }
    for name, start in starts.items():
        query = start(stream, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}/checkpoint")
        query.awaitTermination()
        assert [progress["stateOperators"] for progress in query.recentProgress if progress["numInputRows"]] == [[]]
