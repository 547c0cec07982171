"""The salary premium of frequent skills.

For each skill carried by at least ``min_postings`` jobs, compare the median euro
salary of the jobs with the skill against the median of *every other* job,
untagged ones included.

The "without" median is the costly part: written directly it is an anti join of
skills x jobs. Here it comes from salary histograms instead:

1. one pass over the jobs counts them per (group, salary value) under an all-jobs
   key and per (group, skill, salary value) under each tag, jobs without a salary
   included; this small histogram is written once and all later steps read it;
2. ``without`` = ``all`` - ``with`` per value, for each frequent skill;
3. both cohorts' medians are located by rank in one window pass over the
   histograms (``histogram_medians``).

The work grows with skills x *distinct salary values*, not skills x jobs, and
every step is a partially aggregated ``groupBy`` or an equi-join. The frequent
skills are at most the size of the tag dictionary, so they are broadcast. The
per-value fan-out to frequent skills is an ``explode`` of the (static) dictionary,
filtered by a broadcast semi join, so no cartesian product is planned.

``jobs_without_skill`` lists the cohort itself and is kept as a public operator and
as the cross-check of the histogram method.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlens.config import MIN_POSTINGS_FOR_PREMIUM
from labourlens.functions.dictionary import SKILL_NAMES
from labourlens.functions.numeric import whole
from labourlens.operators.medians import approx_median, histogram_medians, histogram_values
from labourlens.plans.transform import SKILLS_COLUMN
from labourlens.session import work_dir

def _all_tags():
    """The dictionary's tag names as an array literal."""
    return F.array(*[F.lit(s) for s in SKILL_NAMES])


def skill_counts(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Jobs per (group..., skill). A job's tag array holds each tag once."""
    tags = tagged.select(*by, F.explode(SKILLS_COLUMN).alias("skill"))
    return tags.groupBy(*by, "skill").agg(F.count(F.lit(1)).alias("n_postings"))


def frequent_skills(tagged: DataFrame, min_postings: int = MIN_POSTINGS_FOR_PREMIUM,
                    by: Sequence[str] = ()) -> DataFrame:
    """Skills on at least ``min_postings`` distinct jobs (salaried or not); most frequent first."""
    counts = skill_counts(tagged, by).filter(F.col("n_postings") >= min_postings)
    return counts.orderBy(*by, F.col("n_postings").desc(), "skill")


def jobs_without_skill(tagged: DataFrame, min_postings: int = MIN_POSTINGS_FOR_PREMIUM) -> DataFrame:
    """For each frequent skill, every job that does not carry it: one (skill, job_id) row each.

    Each job fans out to the dictionary tags it lacks (at most the dictionary size),
    kept only for frequent skills through a broadcast semi join.
    """
    frequent = skill_counts(tagged).filter(F.col("n_postings") >= min_postings).select("skill")
    lacking = tagged.select(
        F.explode(F.array_except(_all_tags(), F.col(SKILLS_COLUMN))).alias("skill"),
        F.col("id").alias("job_id"),
    )
    return lacking.join(F.broadcast(frequent), "skill", "left_semi")


# Histogram key of all jobs; not a tag name.
_ALL = "\u0000all"


def _histogram(tagged: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Jobs per (group..., skill, ``value`` as ``v``), each job once under ``_ALL`` and once per tag; written and read back."""
    keys = F.explode(F.concat(F.array(F.lit(_ALL)), F.col(SKILLS_COLUMN))).alias("skill")
    hist = tagged.select(*by, value.alias("v"), keys).groupBy(*by, "skill", "v").agg(F.count(F.lit(1)).alias("n"))
    target = work_dir(tagged.sparkSession, "salary-histogram")
    hist.write.parquet(target)
    return tagged.sparkSession.read.schema(hist.schema).parquet(target)


def _frequent_with_complement(hist: DataFrame, by: Sequence[str], min_postings: int) -> DataFrame:
    """Frequent skills per group that leave at least one job of the group without them.

    A skill on every job of its group has no complement and gets no row.
    """
    by = list(by)
    counts = hist.filter(F.col("skill") != _ALL).groupBy(*by, "skill").agg(F.sum("n").alias("n_postings"))
    counts = counts.filter(F.col("n_postings") >= min_postings)
    everyone = hist.filter(F.col("skill") == _ALL)
    if by:
        counts = counts.join(everyone.groupBy(*by).agg(F.sum("n").alias("_jobs")), by, "inner")
        total = F.col("_jobs")
    else:
        total = everyone.agg(F.sum("n")).scalar()
    return counts.filter(F.col("n_postings") < total).select(*by, "skill", "n_postings")


def _cohorts(tagged: DataFrame, by: Sequence[str], min_postings: int) -> tuple[DataFrame, DataFrame]:
    """The frequent skills, and the salary histograms of the jobs ``with`` and ``without`` each (``side``)."""
    by = list(by)
    counted = _histogram(tagged, by, F.col("salary_eur"))
    frequent = _frequent_with_complement(counted, by, min_postings)
    frequent_keys = frequent.select(*by, "skill")
    hist = counted.filter(F.col("v").isNotNull())
    hist_all = hist.filter(F.col("skill") == _ALL).select(*by, "v", F.col("n").alias("n_all"))
    hist_with = hist.filter(F.col("skill") != _ALL).join(frequent_keys, by + ["skill"], "left_semi")

    fanned = hist_all.select(*by, "v", "n_all", F.explode(_all_tags()).alias("skill")).join(
        frequent_keys, by + ["skill"], "left_semi"
    )
    without = (
        fanned.join(hist_with.withColumnRenamed("n", "n_with"), by + ["skill", "v"], "left")
        .select(*by, "skill", F.lit("without").alias("side"), "v",
                (F.col("n_all") - F.coalesce(F.col("n_with"), F.lit(0))).alias("n"))
        .filter(F.col("n") > 0)
    )
    return frequent, hist_with.select(*by, "skill", F.lit("with").alias("side"), "v", "n").unionByName(without)


def _premium(tagged: DataFrame, by: Sequence[str], min_postings: int) -> DataFrame:
    by = list(by)
    frequent, both = _cohorts(tagged, by, min_postings)
    meds = histogram_medians(both, by + ["skill", "side"], "v", "n", "m", "salaried")
    stats = meds.groupBy(*by, "skill").agg(
        F.max(F.when(F.col("side") == "with", F.col("m"))).alias("_m_with"),
        F.max(F.when(F.col("side") == "without", F.col("m"))).alias("_m_without"),
        F.max(F.when(F.col("side") == "with", F.col("salaried"))).alias("n_with_salary"),
    )
    out = frequent.join(stats, by + ["skill"], "left")
    return out.select(
        *by,
        "skill",
        F.col("n_postings").alias("n_postings_with_skill"),
        F.coalesce(F.col("n_with_salary"), F.lit(0)).cast("bigint").alias("n_with_salary"),
        "_m_with",
        "_m_without",
    )


def _report(raw: DataFrame, by: Sequence[str]) -> DataFrame:
    out = raw.select(
        *by,
        "skill",
        "n_postings_with_skill",
        "n_with_salary",
        whole("_m_with").alias("median_salary_eur_with_skill"),
        whole("_m_without").alias("median_salary_eur_without_skill"),
        whole(F.col("_m_with") - F.col("_m_without")).alias("diff_eur"),
    )
    return out.orderBy(*by, F.col("diff_eur").desc_nulls_last(), "skill")


def skill_premium(tagged: DataFrame, min_postings: int = MIN_POSTINGS_FOR_PREMIUM) -> DataFrame:
    """Pooled over countries: median euro salary with and without each frequent skill, and the difference."""
    return _report(_premium(tagged, [], min_postings), [])


def skill_premium_by_country(tagged: DataFrame, min_postings: int = MIN_POSTINGS_FOR_PREMIUM) -> DataFrame:
    """The premium within each country; a skill needs ``min_postings`` jobs in that country."""
    return _report(_premium(tagged, ["country"], min_postings), ["country"])


def sure_rank(n: int, doubt: float = 0.0125) -> int | None:
    """The rank k for which a median surely lies between the k-th smallest and the k-th largest of ``n`` values.

    It is the largest k for which fewer than k heads in n tosses of a fair coin have a
    probability of at most ``doubt``, so the median is missed on either side that rarely.
    """

    def at_most(heads: int) -> float:
        part = total = math.exp(math.lgamma(n + 1) - math.lgamma(heads + 1) - math.lgamma(n - heads + 1) - n * math.log(2))
        while heads and part > total * 1e-17:
            part *= heads / (n - heads + 1)
            total += part
            heads -= 1
        return total

    k = max(0, int(n / 2 - 1.2 * math.sqrt(n)))
    while k and at_most(k - 1) > doubt:
        k -= 1
    while 2 * k < n and at_most(k) <= doubt:
        k += 1
    return k or None


def premium_ranges(tagged: DataFrame, min_postings: int = MIN_POSTINGS_FOR_PREMIUM) -> DataFrame:
    """How sure each skill's premium is: a range for the difference that holds in 95 of 100 cases.

    The median of each cohort lies between two of its salaries (``with_low`` to
    ``with_high``, ``without_low`` to ``without_high``) with 97.5 per cent, whatever the
    salaries' distribution; cohorts below seven salaries have no range. The difference
    is clear when its range does not hold 0. Only ``diff_eur`` is rounded.
    """

    @F.pandas_udf("long")
    def rank(counts: pd.Series) -> pd.Series:
        known = {n: sure_rank(int(n)) for n in counts.unique()}
        return counts.map(known).astype("Int64")

    frequent, both = _cohorts(tagged, [], min_postings)
    totals = both.groupBy("skill", "side").agg(F.sum("n").alias("_all")).withColumn("_rank", rank("_all"))
    ranked = both.join(totals, ["skill", "side"])
    ranges = histogram_values(ranked, ["skill", "side", "_rank"], lambda n: F.col("_rank") - 1, lambda n: n - F.col("_rank"))
    sides = ranges.groupBy("skill").agg(*[
        F.max(F.when(F.col("side") == side, F.col(at))).alias(f"{side}_{name}")
        for side in ("with", "without") for at, name in (("_lo", "low"), ("_hi", "high"))
    ])
    meds = histogram_medians(both, ["skill", "side"], out="m").groupBy("skill").agg(
        (F.max(F.when(F.col("side") == "with", F.col("m"))) - F.max(F.when(F.col("side") == "without", F.col("m")))).alias("diff")
    )
    out = frequent.select("skill").join(meds, "skill", "left").join(sides, "skill", "left")
    low, high = F.col("with_low") - F.col("without_high"), F.col("with_high") - F.col("without_low")
    return out.select(
        "skill", whole("diff").alias("diff_eur"), "with_low", "with_high", "without_low", "without_high",
        low.alias("diff_low"), high.alias("diff_high"), F.coalesce((low > 0) | (high < 0), F.lit(False)).alias("is_clear"),
    ).orderBy(F.col("diff_eur").desc_nulls_last(), "skill")


def approx_skill_premium(tagged: DataFrame, min_postings: int = MIN_POSTINGS_FOR_PREMIUM) -> DataFrame:
    """The pooled premium with approximate medians (rank error at most 1/10000 of each cohort).

    Each job feeds one quantile sketch per frequent skill: the skill's sketch when it
    carries the tag, the complement's otherwise (at most the dictionary size per job).
    Sketches merge map-side, so nothing but sketches is shuffled.
    """
    frequent = _frequent_with_complement(_histogram(tagged, [], F.lit(None).cast("double")), [], min_postings)
    salaried = tagged.filter(F.col("salary_eur").isNotNull()).select(
        F.col("salary_eur").alias("v"), F.col(SKILLS_COLUMN)
    )
    sides = salaried.select(
        "v",
        F.explode(
            F.concat(
                F.transform(F.col(SKILLS_COLUMN), lambda s: F.struct(s.alias("skill"), F.lit(True).alias("has"))),
                F.transform(
                    F.array_except(_all_tags(), F.col(SKILLS_COLUMN)),
                    lambda s: F.struct(s.alias("skill"), F.lit(False).alias("has")),
                ),
            )
        ).alias("side"),
    ).select("v", "side.skill", "side.has")
    sides = sides.join(F.broadcast(frequent.select("skill")), "skill", "left_semi")
    stats = sides.groupBy("skill").agg(
        F.count_if(F.col("has")).cast("bigint").alias("n_with_salary"),
        approx_median(F.when(F.col("has"), F.col("v"))).alias("median_salary_eur_with_skill"),
        approx_median(F.when(~F.col("has"), F.col("v"))).alias("median_salary_eur_without_skill"),
    )
    out = frequent.join(stats, "skill", "left").select(
        "skill",
        F.col("n_postings").alias("n_postings_with_skill"),
        F.coalesce(F.col("n_with_salary"), F.lit(0)).cast("bigint").alias("n_with_salary"),
        "median_salary_eur_with_skill",
        "median_salary_eur_without_skill",
        (F.col("median_salary_eur_with_skill") - F.col("median_salary_eur_without_skill")).alias("diff_eur"),
    )
    return out.orderBy(F.col("diff_eur").desc_nulls_last(), "skill")
