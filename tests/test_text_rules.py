"""Whole-word tagging, the R rule and the junior and remote flags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labourlens.functions import dictionary as D

# text -> tags in dictionary order
TAG_CASES = [
    ("SQL, Python, R, Tableau", ["sql", "python", "tableau", "r"]),
    ("PostgreSQL and T-SQL", ["sql"]),
    ("NoSQL, PySpark, QlikView, GitHub", []),
    ("PowerBI with DAX", ["power bi", "dax"]),
    ("Power-Point and Big Query", ["bigquery", "powerpoint"]),
    ("Excellent English", ["english"]),
    ("Excel and Google Sheets", ["excel", "google sheets"]),
    ("SQL, R and Python", ["sql", "python"]),
    ("R programming with SAS", ["r", "sas"]),
    ("R Studio for R&D", []),
    ("Poste (Région Sud)", ["r"]),
    ("AWS/Azure/GCP", ["aws", "azure", "gcp"]),
    ("pandas numpy matplotlib git", ["pandas", "git", "matplotlib", "numpy"]),
    ("Snowflake, Spark, Looker, Qlik", ["looker", "qlik", "snowflake", "spark"]),
    ("Fluent Italian", ["italian"]),
    ("légit sasé", []),
    ("Reporting duties", []),
    ("python3 and tableau de bord", ["tableau"]),
    ("power bi and big\tquery", ["power bi", "bigquery"]),
    ("power  bi", []),
    ("google  sheets", []),
    ("mysql_db, tsql", ["sql"]),
    ("Für R Studio", []),
    ("R, R.", ["r"]),
    ("SQL² PYTHON", ["python"]),
    ("", []),
]

# (title, description) -> (is_junior, is_remote)
FLAG_CASES = [
    ("JUNIOR Analyst", "On site", True, False),
    ("Analyst", "Mentor junior staff, no remote", False, True),
    ("Praktikum Internship", "Works remotely", False, False),
    ("Data Entry Clerk", "TÉLÉTRAVAIL", True, True),
    ("Analyst Home", "Office tools", False, True),
    (None, None, False, False),
    ("Stage Analyste", "Télétravail partiel", True, True),
    ("Werkstudent", "hybrid cloud", True, True),
    ("Praktikant", "smart  working", False, False),
    ("Becario", "teletravail", True, True),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TAG_CASES)], "i int, t string")


def test_tags_match_expected(texts):
    tagged = D.with_flags_and_tags(texts, "t", F.col("t"), "skills")
    got = {r["i"]: r["skills"] for r in tagged.collect()}
    for i, (text, expected) in enumerate(TAG_CASES):
        assert got[i] == expected, text


def test_term_scan_equals_one_scan_per_tag(texts):
    tagged = D.with_flags_and_tags(texts, "t", F.col("t"), "skills")
    both = tagged.select("i", "skills", D.skill_array_per_tag(F.col("t")).alias("brute"))
    for r in both.collect():
        assert r["skills"] == r["brute"]


def test_exploded_tags_scan_the_text_once(spark):
    texts = spark.range(3).select(F.concat(F.lit("SQL and Python "), F.col("id")).alias("t"))
    tags = D.with_flags_and_tags(texts, "t", F.col("t"), "skills").select(F.explode("skills").alias("skill"))
    assert tags._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert sorted(r["skill"] for r in tags.collect()) == ["python"] * 3 + ["sql"] * 3


def test_flags(spark):
    from labourlens.plans.transform import search_text

    df = spark.createDataFrame([(i, t, d) for i, (t, d, _, _) in enumerate(FLAG_CASES)], "i int, t string, d string")
    out = df.select(
        "i",
        D.is_junior(F.coalesce(F.col("t"), F.lit(""))).alias("j"),
        D.is_remote(search_text(F.col("t"), F.col("d"))).alias("r"),
    )
    got = {r["i"]: (r["j"], r["r"]) for r in out.collect()}
    for i, (t, d, j, rem) in enumerate(FLAG_CASES):
        assert got[i] == (j, rem), (t, d)


def test_r_rule(spark):
    cases = {
        "SQL, Python, R, Tableau": True,
        "(R&D)": True,
        "(Région": True,
        "SQL, R and Python": False,
        "R Studio": False,
        "für": False,
        "R  programming": True,
        "r programming": False,
        "R Programming": False,
        "John R. Smith": True,
        "R /x": True,
        "R  ,": False,
    }
    df = spark.createDataFrame(list(cases.items()), "t string, expected boolean")
    for r in df.select("t", "expected", D.has_r(F.col("t")).alias("got")).collect():
        assert r["got"] == r["expected"], r["t"]


def test_one_scan_equals_separate_patterns_on_real_text(spark):
    from labourlens import queries as Q
    from labourlens.plans.transform import search_text
    from tests.conftest import data_dir

    for folder in ("sf0.01", "odd"):
        jobs = Q.tagged_jobs(spark, data_dir(folder))
        text = search_text(F.col("title"), F.col("description"))
        brute = jobs.select(
            "skills", "is_remote",
            D.skill_array_per_tag(text).alias("tags_brute"),
            D.is_remote(text).alias("remote_brute"),
        )
        bad = brute.filter((F.col("skills") != F.col("tags_brute")) | (F.col("is_remote") != F.col("remote_brute")))
        assert bad.count() == 0, folder


def test_one_scan_handles_adjacent_and_mixed_matches(spark):
    cases = [
        "Remote, R, SQL", "(R) hybrid/Power BI", "R programming and home office", "REMOTE-R",
        "smart working,R.", "T-SQL/R/Python", "Hybrid(R&D)", "r, R , R)", "télétravailR,",
    ]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    out = D.with_flags_and_tags(df, "t", F.col("t"), "skills").select(
        "t", "skills", "is_remote", D.skill_array_per_tag(F.col("t")).alias("b"), D.is_remote(F.col("t")).alias("rb")
    )
    for r in out.collect():
        assert r["skills"] == r["b"] and r["is_remote"] == r["rb"], r["t"]
