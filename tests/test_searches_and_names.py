"""Fetch plans, estimates, lifetimes, term tags, employers and releases against plain versions."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from labourlens import queries as Q
from labourlens.plans import fetch, history, premium
from labourlens.plans import reference_sql as R
from labourlens.plans.employers import LEAST_LETTERS, TIMES_MORE, employer_key, resolve_employers
from labourlens.plans.terms import tag_from_terms
from labourlens.sources.releases import current_release, publish_release, read_release
from tests.conftest import data_dir, duck_for
from tests.pages import files_df, page, posting

FOLDERS = ["odd", "sf0.01"]


def plain_rank(n: int) -> int | None:
    ways, k = 0, 0
    while 80 * (ways + math.comb(n, k)) <= 2**n:  # 1 in 80 is 0.0125
        ways += math.comb(n, k)
        k += 1
    return k or None


def test_sure_rank():
    assert [premium.sure_rank(n) for n in (0, 1, 6, 7, 8)] == [None, None, None, 1, 1]
    assert all(premium.sure_rank(n) == plain_rank(n) for n in [*range(1, 300), 1001, 5000])


def postings_of(folder: str) -> list[dict]:
    rows = duck_for(data_dir(folder)).sql(R.EXPLODE_RESULTS_SQL)
    return [dict(zip(rows.columns, row, strict=True)) for row in rows.fetchall()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_unseen_postings(spark, folder):
    phrases = defaultdict(set)
    for row in postings_of(folder):
        if row["id"] is not None:
            phrases[row["country"], row["id"]].add(row["search_query"])
    searches = Counter(r.country for r in Q.page_audit(spark, data_dir(folder)).collect())
    got = {r.country: r for r in Q.unseen_postings(spark, data_dir(folder)).collect()}
    assert set(got) == set(searches)
    for country, m in searches.items():
        times = Counter(len(found) for (of, _), found in phrases.items() if of == country)
        r, a, once, twice = got[country], (m - 1) / m, times[1], times[2]
        assert (r.n_searches, r.n_found, r.n_once, r.n_twice) == (m, times.total(), once, twice)
        if m == 1:
            assert r.n_unseen is r.std_error is r.pct_found is None
        else:
            assert r.n_unseen == pytest.approx(a * once * (once - 1) / (2 * (twice + 1)))
            assert r.std_error >= math.sqrt(r.n_unseen)


def test_unseen_estimate_is_near_the_truth(spark):
    # 2,000 made-up postings, each found by any of 8 searches with a chance of its own.
    ids = spark.range(2000).withColumn("chance", 0.05 + 0.2 * F.rand(5))
    hits = ids.select(F.lit("it").alias("country"), F.col("id").cast("string").alias("id"), F.explode(F.sequence(F.lit(1), F.lit(8))).alias("q"), "chance")
    hits = hits.where(F.rand(6) < F.col("chance")).select("country", "id", F.concat(F.lit("q"), "q").alias("search_query"))
    audit = hits.select("country", "search_query").distinct()
    r = fetch.unseen_postings(audit, hits).first()
    missing = 2000 - r.n_found
    assert missing > 300 and r.n_unseen - 4 * r.std_error < missing < r.n_unseen * 1.5 + 4 * r.std_error


@pytest.mark.parametrize("folder", FOLDERS)
def test_posting_lifetimes(spark, folder):
    zone = spark.conf.get("spark.sql.session.timeZone")
    landed, days, seen = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in Q.page_files(spark, data_dir(folder)).select("file_name", F.unix_seconds("landed_at").alias("at")).collect():
        landed[r.file_name].add(r.at // 86_400)
    corrupt = {r.file_name for r in Q.split_corrupt_pages(spark, data_dir(folder)).collect()}
    for r in Q.page_metadata(spark, data_dir(folder)).where("name_ok").collect():
        if r.file_name not in corrupt:
            days[r.country] |= landed[r.file_name]
    for row in postings_of(folder):
        if row["id"] is not None:
            seen[row["country"], row["id"]] |= landed[row["file_name"]]
    ends = defaultdict(list)
    for (country, _), on in seen.items():
        later = [d for d in days[country] if d > max(on)]
        ends[country].append((min(later) - min(on), True) if later else (max(on) - min(on), False))
    want = []
    for country, lengths in sorted(ends.items()):
        still = 1.0
        for t in sorted({t for t, closed in lengths if closed}):
            risk, closed = sum(x >= t for x, _ in lengths), lengths.count((t, True))
            still *= 1 - closed / risk
            want.append((country, t, risk, closed, pytest.approx(still)))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert [tuple(r) for r in Q.posting_lifetimes(spark, data_dir(folder)).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lifetimes_by_hand(spark):
    def day(n):
        return datetime.datetime(2026, 6, n, 12)

    files = files_df(spark, [
        ("it_a_p1.json", page([posting("x"), posting("y")]), day(1)), ("it_a_p2.json", page([posting("x")]), day(3)), ("it_a_p3.json", page([posting("z")]), day(6)),
        ("it_a_p4.json", page([]), day(7)), ("es_a_p1.json", page([posting("x")]), day(1)),
    ])
    rows = [tuple(r) for r in history.posting_lifetimes(files).collect()]
    # y closed after 2 days, z after 1, x after 5.
    assert rows == [("it", 1, 3, 1, pytest.approx(2 / 3)), ("it", 2, 2, 1, pytest.approx(1 / 3)), ("it", 5, 1, 1, 0.0)]


def test_daily_fetches(spark):
    grid = spark.createDataFrame([("it", "r&d analyst", 4, 2), ("it", "new", 3, 2), ("es", "done", 2, 2)], "country string, search_query string, max_pages long, results_per_page long")
    files = files_df(spark, [
        ("it_r_d_analyst_p1.json", page([posting("1"), posting("2")])), ("it_r_d_analyst_p2.json", '{"results": [{'),
        ("es_done_p1.json", page([posting("3")])), ("es_done_p2.json", "{cut"),
    ])
    yields = spark.createDataFrame([("it", "r d analyst", 1, 2), ("es", "done", 1, 1)], "country string, search_query string, files_landed long, exclusive_ids long")
    plan = fetch.plan_daily_fetches(fetch.outstanding_pages(grid, files), yields, calls_a_day=2).collect()
    assert [(r.search_query, r.page, r.expected_new) for r in plan] == [
        ("new", 1, 2.0), ("r&d analyst", 2, 2.0), ("r&d analyst", 3, 4 / 3), ("new", 2, 1.0), ("r&d analyst", 4, 1.0), ("new", 3, 2 / 3),
    ]
    assert [(r.call_no, r.fetch_day) for r in plan] == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 3)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_fetches_cover_the_resume_list(spark, folder):
    plan = Q.plan_daily_fetches(spark, data_dir(folder)).collect()
    names = {r.file_name for r in plan}
    assert len(names) == len(plan) and [r.call_no for r in plan] == list(range(1, len(plan) + 1))
    resume = {r.file_name for r in Q.plan_fetch_resume(spark, data_dir(folder)).collect()}
    assert resume <= names and names - resume <= {r.file_name for r in Q.split_corrupt_pages(spark, data_dir(folder)).collect()}


def test_terms(spark):
    texts = ["Senior Data Analyst (C++)", "Data Analysts, .NET; a-b", "x c++y", "\\E.*\\Q x", "CAFÉ data  analyst", "🚀 go & run", None, "a b c d e f g h i j k", "a b c d e f g h i x"]
    jobs = spark.createDataFrame([(str(i), text, None if i % 2 else "SQL_x sql") for i, text in enumerate(texts)], "id string, title string, description string")
    known = ["C++", " data analyst ", "DATA ANALYST", ".net", "net", "a-b", "\\E.*\\Q", "café", "🚀", "&", "", None, " ", "sql", "+", "A b c d e f g h i j", "(c++)", "analyst (C++) sql_x"]
    got = {(r.job_id, r.term) for r in tag_from_terms(jobs, spark.createDataFrame([(t,) for t in known], "name string")).collect()}
    assert got == plain_tags([(r.id, f"{r.title or ''} {r.description or ''}") for r in jobs.collect()], known)
    assert ("0", "analyst (c++) sql_x") in got and ("3", "\\e.*\\q") in got and ("7", "a b c d e f g h i j") in got
    assert tag_from_terms(jobs, spark.createDataFrame([], "name string")).count() == tag_from_terms(jobs.limit(0), jobs.select("title")).count() == 0


def test_texts_stay_off_the_driver(spark, scratch_dir, capsys):
    """Alike texts make a tiny file, which must not pass for a table small enough to gather."""
    spark.range(50).selectExpr("CAST(id AS STRING) id", "'data analyst' title", "repeat('sql and more ', 100) description").write.parquet(f"{scratch_dir}/jobs")
    spark.createDataFrame([("sql",)], "name string").write.parquet(f"{scratch_dir}/terms")
    tag_from_terms(spark.read.parquet(f"{scratch_dir}/jobs"), spark.read.parquet(f"{scratch_dir}/terms")).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and plan.count("BroadcastExchange") == 1


def plain_tags(texts, terms):
    def word(char):
        return char.isalnum() or char == "_"

    found = set()
    for i, text in texts:
        text = f" {text.lower()} "
        for term in {t.strip().lower() for t in terms if t and t.strip()}:
            at = text.find(term, 1)
            while at > 0:
                if not word(text[at - 1]) and not word(text[at + len(term)]):
                    found.add((i, term))
                at = text.find(term, at + 1)
    return found


def test_terms_on_postings(spark):
    jobs = Q.tagged_jobs(spark, data_dir("odd")).select("id", "title", "description", "company")
    rows = jobs.collect()
    known = {r.title for r in rows} | {r.company for r in rows}
    got = {(r.job_id, r.term) for r in tag_from_terms(jobs, jobs.select(F.explode(F.array("title", "company")))).collect()}
    assert got == plain_tags([(r.id, f"{r.title} {r.description}") for r in rows], known) and len(got) > len(rows) / 2


def test_employer_keys():
    same = ["Acme GmbH & Co. KG", "ACME", "Ácme", "Ácme, Inc.", "acme s.a.", "Acme   Ltd"]
    assert {employer_key(name) for name in same} == {"acme"}
    assert [employer_key(x) for x in ("GmbH", "Co", "L'Oréal S.p.A.", "!!!", "Sa Co Ltd", "x_y")] == ["gmbh", "co", "loreal", "", "sa", "x y"]


@pytest.mark.parametrize("folder", [*FOLDERS, None])
def test_employers(spark, folder):
    # Made-up names: a misspelt misspelling, two candidates, and one too frequent to be a misspelling.
    made = {"Northwind": 300, "Northwinds": 30, "Northvinds": 2, "NORTHWIND GmbH": 7, "Nortwind": 3, "Bluewater": 20, "Bluewaters": 20, "Bluewaterz": 2, "Shortco": 50, "Shortca": 1, "??": 2, "!!": 1}
    rows = [(name,) for name, n in made.items() for _ in range(n)] + [(None,)]
    jobs = Q.tagged_jobs(spark, data_dir(folder)).select("company") if folder else spark.createDataFrame(rows, "company string")
    names = Counter(r.company for r in jobs.collect() if r.company is not None)
    keys = Counter()
    for name, n in names.items():
        keys[employer_key(name)] += n

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        short, long = sorted((a, b), key=len)
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1 if len(a) == len(b) else any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    def entity(key):
        right = [(-m, k) for k, m in keys.items() if k and len(key) >= LEAST_LETTERS and m >= TIMES_MORE * keys[key] and near(key, k)]
        return entity(min(right)[1]) if right else key

    groups = defaultdict(list)
    for name, n in names.items():
        groups[entity(employer_key(name)) or ("alone", name)].append((-n, name))
    want = {(name, -n, min(group)[1], -sum(m for m, _ in group)) for group in groups.values() for n, name in group}
    assert {tuple(r) for r in resolve_employers(jobs).collect()} == want


def test_releases(spark, scratch_dir):
    def tables(n):
        return {"jobs": spark.range(n), "job_skills": spark.range(2 * n)}

    def sizes(found):
        return [rows.count() for rows in found]

    with pytest.raises(FileNotFoundError):
        current_release(spark, scratch_dir)
    publish_release(tables(3), scratch_dir)
    early = read_release(spark, scratch_dir, "jobs", "job_skills")
    broken = tables(5) | {"job_skills": spark.range(1).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))}
    with pytest.raises(PySparkException):
        publish_release(broken, scratch_dir)
    assert sizes(read_release(spark, scratch_dir, "jobs", "job_skills")) == [3, 6]
    publish_release(tables(0), scratch_dir)
    assert sizes(read_release(spark, scratch_dir, "jobs", "job_skills")) == [0, 0] and sizes(early) == [3, 6]
