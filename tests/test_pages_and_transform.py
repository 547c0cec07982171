"""Landed files: names, strict JSON, result rows, field types, dedup order and derived columns."""

from __future__ import annotations

import datetime
import json
import random

from pyspark.sql import functions as F

from labourlens.plans import transform as T
from labourlens.sources import landing as L
from tests.pages import files_df, page, posting, rates_df


def _names(spark, names):
    return files_df(spark, [(n, "{}") for n in names])


def test_page_metadata(spark):
    names = [
        "it_data_analyst_p2.json", "gb_bi_developer_p012.json", "IT_data_analyst_p1.json",
        "notes_00.json", "fr_data_analyst_page1.json", "gb_data_analyst_p1.json.tmp", "uk_data_analyst_p3.json",
    ]
    rows = {r["file_name"]: r for r in L.page_metadata(_names(spark, names + names[:2])).collect()}
    assert len(rows) == len(names)
    assert rows["it_data_analyst_p2.json"]["search_query"] == "data analyst"
    assert rows["gb_bi_developer_p012.json"]["page"] == 12
    assert rows["uk_data_analyst_p3.json"]["country"] == "uk"
    for bad in ("IT_data_analyst_p1.json", "notes_00.json", "fr_data_analyst_page1.json", "gb_data_analyst_p1.json.tmp"):
        assert rows[bad]["name_ok"] is False and rows[bad]["country"] is None and rows[bad]["page"] is None


def test_corrupt_pages(spark):
    good = page([posting("1")], count=1)
    files = files_df(spark, [
        ("it_data_analyst_p1.json", good),
        ("it_data_analyst_p2.json", good[:40]),  # cut mid-write
        ("it_data_analyst_p3.json", ""),  # zero length
        ("it_data_analyst_p4.json", good + "\n{}"),  # text after a complete value
        ("it_data_analyst_p5.json", '{"error": "quota"}'),  # parses, no results
        ("it_data_analyst_p6.json", '{"results": null}'),
        ("it_data_analyst_p7.json", "  " + good + "\n\n"),
        ("it_data_analyst_p8.json", '{"results": [{"id": "8", "a": 1, "a": 2}]}'),
        ("notes.json", "not json"),
        ("it_data_analyst_p2.json", good[:40]),
    ])
    bad = {r["file_name"]: r for r in L.split_corrupt_pages(files).collect()}
    assert set(bad) == {"it_data_analyst_p2.json", "it_data_analyst_p3.json", "it_data_analyst_p4.json"}
    assert bad["it_data_analyst_p3.json"]["content_length"] == 0
    ids = sorted(r["id"] for r in L.explode_results(files).collect())
    assert ids == ["1", "1", "8"]


def test_numbers_that_are_not_finite(spark):
    files = files_df(spark, [
        ("it_data_analyst_p1.json", '{"count": Infinity, "results": [{"id": "1", "salary_min": NaN, "salary_max": Infinity}, {"id": "2", "a": {"b": [-Infinity]}}]}'),
        ("it_data_analyst_p2.json", '{"mean": NaN, "results": [{"id": "3", "title": "NaN \\" Infinity", "salary_min": -Infinity, "salary_is_predicted": Infinity}]}'),
        ("it_data_analyst_p3.json", '{"results": [{"id": "4", "salary_min": nan}]}'),
        ("it_data_analyst_p4.json", '{"results": [{"id": "5", "salary_min": NaN5}]}'),
        ("it_data_analyst_p5.json", '{"results": [{"id": "6", "salary_min": +Infinity}]}'),
        ("it_data_analyst_p6.json", '{"results": [{"id": "7", "salary_min": 1Infinity}]}'),
        ("it_data_analyst_p7.json", '{"results": [NaN], "x": "NaN'),
    ])
    infinite = float("inf")
    rows = {r.id: r for r in L.explode_results(files).collect()}
    assert {i: (r.salary_min, r.salary_max) for i, r in rows.items()} == {"1": (None, infinite), "2": (None, None), "3": (-infinite, None)}
    assert (rows["3"].title, rows["3"].salary_is_predicted) == ('NaN " Infinity', "Infinity")
    assert {r.page for r in L.split_corrupt_pages(files).collect()} == {3, 4, 5, 6, 7}
    assert {r.page: r.count_estimate for r in L.page_stats(files).collect()} == {1: None, 2: None}


def test_same_pages_are_valid_as_for_a_plain_parser(spark):
    pick = random.Random(11)
    pages = ['{"count": 5, "results": [{"id": "1", "x": 1.5e3, "t": "a\\"b NaN"}, null, 3], "z": {"a": [true]}}', "[1,2]", ' {"results":null}\n', '"x"']
    parts = [*'{}[]",:\\ 019-+.eE\n\t\x01\'aNtu/*#', "NaN", "Infinity", "-Infinity", "INF", "null", "\ufeff", '"end":"x"']
    damaged = set(pages)
    for _ in range(4000):
        text, at = pick.choice(pages), pick.randrange(1, 90)
        damaged.add(text[:at] + pick.choice(["", pick.choice(parts)]) + text[at + pick.randrange(2) :])

    def valid(text):
        try:
            return json.loads(text) is not text
        except ValueError:
            return False

    names = {f"it_x_p{i}.json": text for i, text in enumerate(sorted(damaged))}
    corrupt = {r.file_name for r in L.split_corrupt_pages(files_df(spark, list(names.items())).repartition(4)).collect()}
    assert corrupt == {name for name, text in names.items() if not valid(text)}


def test_pages_of_any_size(spark):
    sizes = spark.sql("""SELECT concat('it_x_p', page, '.json') file_name, timestamp'2026-06-01' landed_at, concat('{"results":[',
        array_join(transform(sequence(1, 1500), i -> concat('{"id":"', i, '","description":"', repeat('y', 100000), '"}')), ','), ']', end) content
        FROM VALUES (1, '}'), (2, '') t(page, end)""")
    assert [r.page for r in L.split_corrupt_pages(sizes).collect()] == [2]
    assert L.explode_results(sizes).select("id").distinct().count() == 1500


def test_city_date_salary(spark):
    results = [
        posting("a", location={"area": ["Italia", " Milano "]}, created="2026-07-03T23:30:00Z", salary_min=40000, salary_max=60000),
        posting("b", location={"area": ["Italia", " "], "display_name": "Roma"}, created="n/a", salary_min=40000),
        posting("c", location={"area": ["Italia"]}, created="2026-02-30", salary_max=60000),
        posting("d", location={"area": [], "display_name": "  "}, created="2026-07-03", salary_min=0, salary_max=50000),
        posting("e", location="Milano", created="2026-07-03T10:00:00.123+02:00"),
        posting("f", created="2026-07-03T25:00:00Z"),
        posting("g", location={"area": ["France", " Paris "]}),
    ]
    files = files_df(spark, [("gb_data_analyst_p1.json", page(results))])
    jobs = {r["id"]: r for r in T.build_tagged_jobs(files, rates_df(spark)).collect()}
    assert [jobs[k]["city"] for k in "abcdefg"] == ["Milano", "Roma", "Italia", None, None, None, "Paris"]
    d = datetime.date(2026, 7, 3)
    assert [jobs[k]["created"] for k in "abcdefg"] == [d, None, None, d, d, None, None]
    assert jobs["a"]["salary_mid"] == 50000.0 and abs(jobs["a"]["salary_eur"] - 58500.0) < 1e-6
    assert jobs["b"]["salary_mid"] == 40000.0 and jobs["c"]["salary_mid"] == 60000.0
    assert jobs["d"]["salary_mid"] == 25000.0 and jobs["e"]["salary_mid"] is None


def test_dedup_is_independent_of_partitioning(spark):
    rows = []
    for i in range(60):
        rows.append((f"it_data_analyst_p{i % 7 + 1}.json", page([posting(str(j % 11), title=f"t{i}-{j}") for j in range(i % 5 + 1)])))
    files = files_df(spark, rows)
    a = sorted(map(tuple, T.jobs_table(T.build_tagged_jobs(files, rates_df(spark))).collect()), key=repr)
    b = sorted(map(tuple, T.jobs_table(T.build_tagged_jobs(files.repartition(7), rates_df(spark))).collect()), key=repr)
    c = sorted(map(tuple, T.jobs_table(T.build_tagged_jobs(files.union(files).coalesce(1), rates_df(spark))).collect()), key=repr)
    assert a == b == c


def test_scan_landing_dir_reads_json_files(spark, scratch_dir):
    import os

    from labourlens.plans.transform import rates_from_mapping

    pages = {
        "it_data_analyst_p1.json": page([posting("1", salary_min=100), posting("2")], count=2),
        "gb_data_analyst_p1.json": page([posting("3", salary_min=100)]),
        "it_data_analyst_p2.json": '{"results": [',
        "notes.txt": "not a page",
    }
    for name, content in pages.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write(content)
    files = L.scan_landing_dir(spark, scratch_dir)
    assert sorted(r["file_name"] for r in files.collect()) == sorted(n for n in pages if n.endswith(".json"))
    assert [r["file_name"] for r in L.split_corrupt_pages(files).collect()] == ["it_data_analyst_p2.json"]
    jobs = {r["id"]: r for r in T.build_tagged_jobs(files, rates_from_mapping(spark, {"gb": 1.17})).collect()}
    assert set(jobs) == {"1", "2", "3"}
    assert abs(jobs["3"]["salary_eur"] - 117.0) < 1e-9 and jobs["1"]["salary_eur"] == 100.0


def test_attach_skills_round_trip(spark):
    from labourlens import queries as Q
    from tests.conftest import data_dir

    tagged = Q.tagged_jobs(spark, data_dir("odd"))
    rebuilt = T.attach_skills(T.jobs_table(tagged), T.skills_table(tagged).union(T.skills_table(tagged)))
    cols = list(T.JOBS_COLUMNS) + [T.SKILLS_COLUMN]
    a = sorted(map(tuple, rebuilt.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, tagged.select(*cols).collect()), key=repr)
    assert a == b


def test_each_page_is_parsed_once(spark):
    files = files_df(spark, [("gb_x_p1.json", page([posting("1")]))])
    plan = L.read_pages(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_json(") + plan.count("JsonToStructs") == 1
