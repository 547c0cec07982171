"""Landed pages to the deduplicated ``jobs`` table and its skill tags.

One lazy plan: parse and unnest the pages, drop postings without an id, keep the
first copy of each id by ``(file_name, pos)``, then derive dates, salaries, flags
and tags on the survivors only. The dedup is the only shuffle.

The kept copy is chosen across countries and phrases, so restricting to a country
must happen after this step, never before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlens.functions import dictionary as D
from labourlens.operators.dedup import dedup_first
from labourlens.sources.landing import raw_postings

JOBS_COLUMNS = (
    "id", "title", "company", "country", "city", "created", "description",
    "salary_min", "salary_max", "salary_is_predicted", "contract_time", "url",
    "search_query", "salary_mid", "salary_eur", "is_junior", "is_remote",
)

SKILLS_COLUMN = "skills"

# ISO-8601 date-time (optional fraction, optional Z or offset) or a bare date.
_CREATED_FORMAT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?)?\z"
)


def parse_created(text: Column) -> Column:
    """The calendar date written in the first ten characters of an ISO timestamp or date.

    No time-zone conversion happens, so the result is the same in every session time
    zone. Other text and impossible dates give null.
    """
    return F.when(text.rlike(_CREATED_FORMAT), F.substring(text, 1, 10).try_cast("date"))


def salary_mid(lo: Column, hi: Column) -> Column:
    """Mean of the bounds that exist; null when neither does. Zero is a value."""
    return F.when(lo.isNotNull() & hi.isNotNull(), (lo + hi) / F.lit(2.0)).otherwise(F.coalesce(lo, hi))


def search_text(title: Column, description: Column) -> Column:
    """Title, one space, description; missing parts read as empty."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))


def with_euro_salary(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``salary_eur`` = ``salary_mid`` times the country's rate (unchanged without a rate).

    ``rates`` holds one row per country (``country``, ``rate_to_eur``). The join is left
    to the planner: a rate table this small is broadcast by the size check of
    ``spark.sql.autoBroadcastJoinThreshold``, and a large one would be sort-merged.
    """
    r = rates.select(F.col("country").alias("_rate_country"), F.col("rate_to_eur").alias("_rate"))
    joined = df.join(r, df["country"] == r["_rate_country"], "left")
    eur = F.col("salary_mid") * F.coalesce(F.col("_rate"), F.lit(1.0))
    return joined.withColumn("salary_eur", eur).drop("_rate_country", "_rate")


def rates_from_mapping(spark, mapping: dict[str, float]) -> DataFrame:
    """A rate table from a {country: rate} mapping (for callers without a currency table)."""
    return spark.createDataFrame(list(mapping.items()), "country string, rate_to_eur double")


def kept_postings(postings: DataFrame) -> DataFrame:
    """Postings with an id, one per id: the copy with the smallest ``(file_name, pos)``."""
    cols = [
        "id", "file_name", "pos", "country", "search_query", "title", "description",
        "created", "company_name", "city", "salary_min", "salary_max", "predicted",
        "contract_time", "redirect_url",
    ]
    with_id = postings.filter(F.col("id").isNotNull()).select(*cols)
    return dedup_first(with_id, "id", ["file_name", "pos"])


def build_tagged_jobs(files: DataFrame, rates: DataFrame) -> DataFrame:
    """The ``jobs`` columns plus ``skills``, the posting's tags in dictionary order."""
    return tag_postings(raw_postings(files), rates)


def tag_postings(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """``build_tagged_jobs`` from postings that are already read from their pages."""
    kept = kept_postings(postings)
    title = F.coalesce(F.col("title"), F.lit(""))
    description = F.coalesce(F.col("description"), F.lit(""))
    jobs = kept.select(
        F.col("id"),
        title.alias("title"),
        F.col("company_name").alias("company"),
        F.col("country"),
        F.col("city"),
        parse_created(F.col("created")).alias("created"),
        description.alias("description"),
        F.col("salary_min"),
        F.col("salary_max"),
        F.col("predicted").alias("salary_is_predicted"),
        F.col("contract_time"),
        F.col("redirect_url").alias("url"),
        F.col("search_query"),
        salary_mid(F.col("salary_min"), F.col("salary_max")).alias("salary_mid"),
    )
    jobs = with_euro_salary(jobs, rates).select(*[c for c in JOBS_COLUMNS if c not in ("is_junior", "is_remote")])
    text = search_text(F.col("title"), F.col("description"))
    return D.with_flags_and_tags(jobs, "title", text, SKILLS_COLUMN)


def jobs_table(tagged: DataFrame) -> DataFrame:
    """The 17 ``jobs`` columns of a tagged jobs frame."""
    return tagged.select(*JOBS_COLUMNS)


def skills_table(tagged: DataFrame) -> DataFrame:
    """``job_skills``: one (job_id, skill) row per tag of each job; untagged jobs give none."""
    return tagged.select(F.col("id").alias("job_id"), F.explode(SKILLS_COLUMN).alias("skill"))


def attach_skills(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Rebuild the tagged form from separate ``jobs`` and ``job_skills`` tables.

    Tag rows whose job is missing are dropped; repeated tag rows count once. Tags are
    put back in dictionary order. A job's array is bounded by the dictionary size.
    """
    order = F.array(*[F.lit(n) for n in D.SKILL_NAMES])

    def dictionary_order(a, b):
        pa, pb = F.array_position(order, a), F.array_position(order, b)
        return F.when(pa < pb, -1).when(pa > pb, 1).when(a < b, -1).when(a > b, 1).otherwise(0)

    per_job = job_skills.groupBy("job_id").agg(
        F.array_sort(F.collect_set("skill"), dictionary_order).alias(SKILLS_COLUMN)
    )
    joined = jobs.join(per_job, jobs["id"] == per_job["job_id"], "left").drop("job_id")
    return joined.withColumn(SKILLS_COLUMN, F.coalesce(F.col(SKILLS_COLUMN), F.array().cast("array<string>")))


def has_r_table(tagged: DataFrame) -> DataFrame:
    """Per job: whether its text mentions the R language by the context rule."""
    text = search_text(F.col("title"), F.col("description"))
    return tagged.select("id", D.has_r(text).alias("has_r"))
