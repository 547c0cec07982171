"""The one-pager's figures: chart series, pivots and headline numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.config import ONEPAGER_COUNTRIES, TOP_SKILLS_PIVOT
from labourlens.operators.aggregates import count_if, top_k
from labourlens.operators.medians import cohort_medians


def postings_by_country(jobs: DataFrame) -> DataFrame:
    """Postings per country with upper-case labels, alphabetical: the chart series."""
    counts = jobs.groupBy("country").agg(F.count(F.lit(1)).alias("postings"))
    return counts.select(F.upper("country").alias("country"), "postings").orderBy("country")


def country_pivot(jobs: DataFrame) -> DataFrame:
    """Postings and unrounded median euro salary per country (null where a country has no salary)."""
    counts = jobs.groupBy("country").agg(F.count(F.lit(1)).alias("postings"))
    meds = cohort_medians(jobs, ["country"], F.col("salary_eur"), {"median_salary_eur": F.lit(True)})
    agg = counts.join(meds, "country", "left")
    return agg.select(F.upper("country").alias("country"), "postings", "median_salary_eur").orderBy("country")


def skill_pivot(job_skills: DataFrame, k: int = TOP_SKILLS_PIVOT) -> DataFrame:
    """The ``k`` skills with the most tag rows; ties by name in code-point order."""
    counts = job_skills.groupBy("skill").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k(counts, "skill", "mentions", k)


def headline_figures(jobs: DataFrame, job_skills: DataFrame, countries=ONEPAGER_COUNTRIES) -> DataFrame:
    """One row: postings with a country, salary coverage, the median of each listed country, top skill.

    ``total_postings`` counts jobs with a non-empty country; coverage tests ``salary_eur``
    and is null when there are no postings. The top skill is the one with the most tag
    rows, ties to the smallest name; null without tags.
    """
    has_country = F.col("country").isNotNull() & (F.col("country") != "")
    sal = F.col("salary_eur")
    totals = jobs.agg(
        count_if(has_country).alias("total_postings"),
        count_if(has_country & sal.isNotNull()).alias("_salaried"),
    )
    meds = cohort_medians(jobs, [], sal, {f"median_salary_eur_{c}": F.col("country") == c for c in countries})
    for c in countries:
        name = f"median_salary_eur_{c}"
        totals = totals.withColumn(name, meds.agg(F.max(name)).scalar())
    counts = job_skills.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), "skill").limit(1).agg(F.first("skill")).scalar()
    share = F.when(F.col("total_postings") != 0, F.col("_salaried") / F.col("total_postings"))
    return totals.select(
        "total_postings",
        share.cast("double").alias("share_with_salary"),
        *[f"median_salary_eur_{c}" for c in countries],
        top.alias("top_skill"),
    )
