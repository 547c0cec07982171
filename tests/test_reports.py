"""Rounding helpers and report rules on small made-up jobs tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from labourlens.functions.numeric import pct, whole
from labourlens.plans import premium as P

JOB_SCHEMA = (
    "id string, country string, city string, company string, contract_time string, salary_mid double, "
    "salary_eur double, salary_is_predicted boolean, is_junior boolean, is_remote boolean, "
    "search_query string, skills array<string>"
)


def jobs(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {"id": str(i), "country": "it", "city": None, "company": None, "contract_time": None,
             "salary_mid": None, "salary_eur": None, "salary_is_predicted": None, "is_junior": False,
             "is_remote": False, "search_query": "data analyst", "skills": []}
        d.update(r)
        if d["salary_eur"] is not None and d["salary_mid"] is None:
            d["salary_mid"] = d["salary_eur"]
        full.append(tuple(d[k.split()[0]] for k in JOB_SCHEMA.split(", ")))
    return spark.createDataFrame(full, JOB_SCHEMA)


def test_pct_and_whole(spark):
    df = spark.createDataFrame([(23, 80), (1, 3), (2, 3), (0, 0), (1962, 3744), (1, 8)], "n long, d long")
    assert [r[0] for r in df.select(pct("n", "d")).collect()] == [28.8, 33.3, 66.7, None, 52.4, 12.5]
    x = spark.createDataFrame([(2.5,), (10.4,), (5.6,), (58499.99999999999,), (-2.5,), (None,), (0.0,)], "x double")
    assert [r[0] for r in x.select(whole("x")).collect()] == [3, 10, 6, 58500, -3, None, 0]


def _premium_rows(spark):
    rows = []
    # 50 python jobs with salaries 100..149, 49 sql jobs, 30 untagged; made-up salaries.
    for i in range(50):
        rows.append({"skills": ["python"], "salary_eur": 100.0 + i})
    for i in range(49):
        rows.append({"skills": ["sql"], "salary_eur": 10.0 + i})
    for i in range(30):
        rows.append({"skills": [], "salary_eur": 60.0 + i if i % 3 else None})
    return jobs(spark, rows)


def test_premium_threshold_and_complement(spark):
    df = _premium_rows(spark)
    out = {r["skill"]: r for r in P.skill_premium(df).collect()}
    assert set(out) == {"python"}
    py = out["python"]
    assert py["n_postings_with_skill"] == 50 and py["n_with_salary"] == 50
    without = sorted([10.0 + i for i in range(49)] + [60.0 + i for i in range(30) if i % 3])
    n = len(without)
    m = (without[(n - 1) // 2] + without[n // 2]) / 2
    assert py["median_salary_eur_with_skill"] == 125
    assert py["median_salary_eur_without_skill"] == int(m + 0.5)


def test_histogram_premium_equals_anti_join_premium(spark):
    df = _premium_rows(spark)
    hist = P._premium(df, [], 40).select("skill", "_m_with", "_m_without")
    cohort = P.jobs_without_skill(df, 40)
    salaries = df.select(F.col("id").alias("job_id"), "salary_eur")
    brute = cohort.join(salaries, "job_id").groupBy("skill").agg(F.median("salary_eur").alias("m"))
    got = {r["skill"]: r["_m_without"] for r in hist.collect()}
    want = {r["skill"]: r["m"] for r in brute.collect()}
    assert got.keys() == want.keys() == {"python", "sql"}
    for k in got:
        assert abs(got[k] - want[k]) < 1e-9


def test_skill_on_every_job_has_no_premium_row(spark):
    rows = [{"skills": ["sql"], "salary_eur": float(i)} for i in range(60)]
    assert P.skill_premium(jobs(spark, rows)).count() == 0
    assert P.jobs_without_skill(jobs(spark, rows)).count() == 0
