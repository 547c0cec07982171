"""Headline findings: country shares, junior discount, tag coverage, estimated salaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.functions.numeric import pct
from labourlens.functions.text import strip_ws
from labourlens.operators.aggregates import count_if, share_within_group
from labourlens.operators.medians import cohort_medians
from labourlens.plans.transform import SKILLS_COLUMN


def country_share(jobs: DataFrame) -> DataFrame:
    """Each country's share of all jobs; the total is a scalar subquery over the per-country counts."""
    counts = jobs.groupBy("country").agg(F.count(F.lit(1)).alias("postings"))
    total = counts.agg(F.sum("postings")).scalar()
    return counts.select("country", "postings", pct(F.col("postings"), total).alias("pct_of_all")).orderBy(
        F.col("postings").desc(), "country"
    )


def junior_discount(jobs: DataFrame) -> DataFrame:
    """Per country: 1 - median junior salary / median salary of all jobs, unrounded."""
    sal = F.col("salary_eur")
    counts = jobs.groupBy("country").agg(
        count_if(F.col("is_junior") & sal.isNotNull()).alias("n_junior_with_salary")
    )
    meds = cohort_medians(jobs, ["country"], sal, {"median_all": F.lit(True), "median_junior": F.col("is_junior")})
    agg = counts.join(meds, "country", "left")
    discount = F.when(F.col("median_all") != 0, F.lit(1.0) - F.col("median_junior") / F.col("median_all"))
    return agg.select("country", "median_all", "median_junior", "n_junior_with_salary",
                      discount.alias("junior_discount")).orderBy("country")


def skill_coverage(tagged: DataFrame) -> DataFrame:
    """Share of jobs with at least one tag."""
    agg = tagged.agg(
        count_if(F.size(SKILLS_COLUMN) > 0).alias("postings_with_tag"),
        F.count(F.lit(1)).alias("total_jobs"),
    )
    return agg.select("postings_with_tag", "total_jobs", pct("postings_with_tag", "total_jobs").alias("pct_with_tag"))


def predicted_salary_share(jobs: DataFrame) -> DataFrame:
    """Per country: the share of jobs whose salary is the source's own estimate."""
    agg = jobs.groupBy("country").agg(
        F.count(F.lit(1)).alias("postings"),
        count_if(F.col("salary_is_predicted")).alias("n_predicted"),
    )
    return agg.select("country", "postings", "n_predicted", pct("n_predicted", "postings").alias("pct_predicted")).orderBy(
        "country"
    )


def salary_bands(jobs: DataFrame, width: int = 10000) -> DataFrame:
    """Per country: jobs per euro salary band of ``width`` and their share of the country's salaried jobs.

    A band is ``[band_start, band_start + width)``; jobs without a salary are left out.
    """
    salaried = jobs.filter(F.col("salary_eur").isNotNull())
    bands = salaried.groupBy(
        "country", (F.floor(F.col("salary_eur") / width) * width).cast("bigint").alias("band_start")
    ).agg(F.count(F.lit(1)).alias("n_jobs"))
    shares = share_within_group(bands, ["country"], "n_jobs", "pct_of_country_salaried")
    return shares.orderBy("country", "band_start")


def employer_variants(jobs: DataFrame) -> DataFrame:
    """Employers whose names differ only by case or outer white space, with their spellings.

    One row per employer key (the name stripped and lower-cased) that has more than
    one spelling: the number of spellings, their jobs, and the most used spelling
    (ties to the smallest name by code point).
    """
    named = jobs.filter(F.col("company").isNotNull()).select(
        F.lower(strip_ws(F.col("company"))).alias("employer_key"), "company"
    )
    spellings = named.groupBy("employer_key", "company").agg(F.count(F.lit(1)).alias("n"))
    per_key = spellings.groupBy("employer_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n").cast("bigint").alias("n_postings"),
        F.min(F.struct((-F.col("n")).alias("o"), F.col("company").alias("c"))).alias("_top"),
    )
    return per_key.filter(F.col("n_spellings") > 1).select(
        "employer_key", F.col("n_spellings").cast("bigint"), "n_postings", F.col("_top.c").alias("top_spelling")
    ).orderBy(F.col("n_postings").desc(), "employer_key")
