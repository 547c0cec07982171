"""How skills go together, and what each adds to pay among otherwise like postings.

Both start from counts per set of tags. Jobs share few different sets, so what follows
works on far fewer rows than there are jobs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.config import MIN_POSTINGS_FOR_PREMIUM
from labourlens.functions.numeric import pct
from labourlens.plans.premium import frequent_skills
from labourlens.plans.transform import SKILLS_COLUMN


def skill_pairs(tagged: DataFrame) -> DataFrame:
    """For each skill, the other skills on the same jobs: how many, their share, and how far above chance (``lift``)."""
    sets = tagged.where(F.size(SKILLS_COLUMN) > 0).groupBy(SKILLS_COLUMN).agg(F.count("*").alias("n"))
    ones = sets.select("n", SKILLS_COLUMN, F.explode(SKILLS_COLUMN).alias("skill"))
    # A skill paired with itself counts the jobs with the skill.
    pairs = ones.select("n", "skill", F.explode(SKILLS_COLUMN).alias("other_skill")).groupBy("skill", "other_skill").agg(F.sum("n").alias("n_with_both"))
    single = pairs.where("skill = other_skill").select("skill", F.col("n_with_both").alias("n_with_skill"))
    other = single.select(F.col("skill").alias("other_skill"), F.col("n_with_skill").alias("n_with_other"))
    everyone = sets.agg(F.sum("n")).scalar()
    joined = pairs.where("skill != other_skill").join(single, "skill").join(other, "other_skill")
    both, one, two = (F.col(x).cast("double") for x in ("n_with_both", "n_with_skill", "n_with_other"))
    return joined.select(
        "skill", "other_skill", "n_with_skill", "n_with_both", pct("n_with_both", "n_with_skill").alias("pct_also"),
        (both * everyone.cast("double") / (one * two)).alias("lift"),
    ).orderBy("skill", F.desc("n_with_both"), "other_skill")


def adjusted_skill_premium(tagged: DataFrame, min_postings: int = MIN_POSTINGS_FOR_PREMIUM) -> DataFrame:
    """Pay with each frequent skill relative to like jobs without it: ``skill``, ``n_with_salary``, ``salary_ratio``.

    A ridge regression (penalty 1, none on the constant) of the logarithm of the euro
    salary on country, junior level and frequent skills. Spark counts how often two terms
    hold together; the equations have one row per term and are solved here.
    """
    spark = tagged.sparkSession
    skills = [row["skill"] for row in frequent_skills(tagged, min_postings).collect()]
    paid = tagged.where("salary_eur > 0 AND NOT isnan(salary_eur) AND salary_eur < double('infinity')")
    held = F.array_intersect(SKILLS_COLUMN, F.array(*map(F.lit, skills)).cast("array<string>"))
    alike = paid.select("country", "is_junior", held.alias("skills"), F.log("salary_eur").alias("pay"))
    alike = alike.groupBy("country", "is_junior", "skills").agg(F.count("*").alias("n"), F.sum("pay").alias("pay"))
    terms = F.concat(
        F.array(F.lit("constant"), F.concat(F.lit("country:"), "country")), F.when(F.col("is_junior"), F.array(F.lit("junior"))).otherwise(F.array().cast("array<string>")),
        F.transform("skills", lambda skill: F.concat(F.lit("skill:"), skill)),
    )
    listed = alike.select("n", "pay", terms.alias("terms")).select("n", "pay", "terms", F.explode("terms").alias("one"))
    rows = listed.select("n", "pay", "one", F.explode("terms").alias("two")).groupBy("one", "two").agg(F.sum("n").alias("n"), F.sum("pay").alias("pay")).collect()

    place = {name: i for i, name in enumerate(sorted({row["one"] for row in rows} | {"constant"} | {f"skill:{skill}" for skill in skills}))}
    together, pay = np.eye(len(place)), np.zeros(len(place))
    together[place["constant"], place["constant"]] = 0 if rows else 1
    count = dict.fromkeys(skills, 0)
    for one, two, n, total in rows:
        together[place[one], place[two]] += n
        if one == two:
            pay[place[one]] = total
            if one.startswith("skill:"):
                count[one.removeprefix("skill:")] = n
    added = np.linalg.solve(together, pay)
    result = [(skill, count[skill], float(np.exp(added[place[f"skill:{skill}"]]))) for skill in skills]
    return spark.createDataFrame(result, "skill string, n_with_salary bigint, salary_ratio double").orderBy(F.desc("salary_ratio"), "skill")
