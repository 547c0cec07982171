"""Ages, versions, phrase yield, skill pairs and the adjusted premium, with answers worked out by hand or plainly."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourlens import queries as Q
from labourlens.plans import fetch, history, skills
from labourlens.sources import landing as L
from tests.conftest import data_dir
from tests.pages import files_df, page, posting

DAY = datetime.datetime(2026, 6, 10, 12, tzinfo=datetime.timezone.utc)


def at(days: float) -> datetime.datetime:
    return DAY + datetime.timedelta(days=days)


def test_posting_age(spark):
    files = files_df(spark, [
        ("gb_a_p1.json", page([posting("1", created="2026-06-10T23:00:00Z"), posting("2", created="2026-06-08"), posting("3", created="n/a")]), at(0)),
        ("gb_a_p2.json", page([posting("1", created="2026-06-01"), posting("4", created="2026-06-12"), posting(None, created="2026-06-01")]), at(0.49)),
        ("gb_a_p2.json", page([posting("1", created="2026-06-01"), posting("4", created="2026-06-12"), posting(None, created="2026-06-01")]), at(0.49)),
    ])
    assert [tuple(r) for r in history.posting_age(files).collect()] == [("gb", -2, 1, 33.3, 33.3), ("gb", 0, 1, 33.3, 66.7), ("gb", 2, 1, 33.3, 100.0)]


def test_posting_history(spark):
    def seen(name, days, title, **more):
        return name, page([posting("1", title=title, **more)]), at(days)

    files = files_df(spark, [
        seen("gb_a_p1.json", 0, "A"), seen("gb_b_p1.json", 0, "ignored"), seen("de_a_p2.json", 0.1, "A"), seen("gb_a_p3.json", 1, "A"),
        seen("gb_a_p4.json", 1.1, "B"), seen("gb_a_p5.json", 3, "A"), seen("gb_a_p5.json", 3, "A"), seen("gb_a_p6.json", 4, "A", salary_min=5),
    ])
    rows = history.posting_history(files).orderBy("version").collect()
    assert [(r.version, r.title, r.salary_min) for r in rows] == [(1, "A", None), (2, "B", None), (3, "A", None), (4, "A", 5.0)]
    starts = [r.valid_from for r in rows]
    assert [(b - a).total_seconds() / 86400 for a, b in zip(starts, starts[1:])] == pytest.approx([1.1, 1.9, 1])
    assert [r.valid_to for r in rows] == [*starts[1:], None]


def test_phrase_yield(spark):
    files = files_df(spark, [
        ("gb_a_p1.json", page([posting("1"), posting("1"), posting("2"), posting(None)])), ("gb_a_p2.json", page([posting("")])),
        ("de_a_p1.json", page([posting("2"), posting("3")])), ("gb_b_p1.json", page([])), ("gb_b_p2.json", "{cut"),
    ])
    got = fetch.phrase_yield(fetch.page_audit(L.page_stats(files)), L.raw_postings(files)).collect()
    assert [tuple(r) for r in got] == [("de", "a", 1, 2, 1, 1.0), ("gb", "a", 2, 3, 2, 1.0), ("gb", "b", 1, 0, 0, 0.0)]


def test_skill_pairs(spark):
    rows = [(["sql", "python"],)] * 2 + [(["sql"],), (["excel"],), ([],), (["sql", "excel"],)]
    got = [tuple(r) for r in skills.skill_pairs(spark.createDataFrame(rows, "skills array<string>")).collect()]
    assert got == [
        ("excel", "sql", 2, 1, 50.0, 1 * 5 / 8), ("python", "sql", 2, 2, 100.0, 2 * 5 / 8),
        ("sql", "python", 4, 2, 50.0, 2 * 5 / 8), ("sql", "excel", 4, 1, 25.0, 1 * 5 / 8),
    ]


def test_adjusted_premium_equals_plain_regression(spark):
    jobs = Q.tagged_jobs(spark, data_dir("sf0.01"))
    frequent = sorted(r.skill for r in Q.frequent_skills(spark, data_dir("sf0.01")).collect())
    rows = jobs.where("salary_eur > 0").select("country", "is_junior", "skills", "salary_eur").collect()
    countries = sorted({r.country for r in rows})
    x = np.array([[1, *(r.country == c for c in countries), r.is_junior, *(s in r.skills for s in frequent)] for r in rows], float)
    # The penalty as extra observations of 0, one for each coefficient but the constant.
    penalty = np.eye(x.shape[1])[1:]
    found = np.linalg.lstsq(np.vstack([x, penalty]), np.array([math.log(r.salary_eur) for r in rows] + [0.0] * len(penalty)), rcond=None)[0]
    want = {s: math.exp(v) for s, v in zip(frequent, found[-len(frequent):], strict=True)}
    got = {r.skill: r.salary_ratio for r in skills.adjusted_skill_premium(jobs).collect()}
    assert got == pytest.approx(want, rel=1e-9) and len(got) > 0


def test_adjusted_premium_without_salaries(spark):
    jobs = spark.createDataFrame([("gb", False, ["sql"], None)] * 3, "country string, is_junior boolean, skills array<string>, salary_eur double")
    assert [tuple(r) for r in skills.adjusted_skill_premium(jobs, 2).collect()] == [("sql", 0, 1.0)]
    assert skills.adjusted_skill_premium(jobs.where(F.lit(False))).count() == 0
