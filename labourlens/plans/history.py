"""Postings over time: how old they are when they land, and how they change between landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourlens.functions.numeric import pct
from labourlens.operators.dedup import dedup_first
from labourlens.plans.transform import parse_created
from labourlens.session import work_dir
from labourlens.sources.landing import accepted_pages, explode_postings, raw_postings

#: What a posting says about itself. The search that found it is no part of this.
STATE_COLUMNS = (
    "title", "description", "company", "city", "created", "salary_min", "salary_max", "salary_is_predicted", "contract_time",
)


def posting_age(files: DataFrame) -> DataFrame:
    """Per country and age in days at landing: kept postings, their share, and the share up to this age.

    The age is the landing's UTC date less the posting's creation date, negative where
    it was created later. Postings without a creation date are left out.
    """
    copies = raw_postings(files, ["landed_at"]).where("id IS NOT NULL")
    kept = dedup_first(copies.select("id", "file_name", "pos", "country", parse_created(F.col("created")).alias("created"), "landed_at"), "id", ["file_name", "pos"])
    # Counted in days since 1970, so the session's time zone plays no part.
    landed_day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000))
    aged = kept.where("created IS NOT NULL").groupBy("country", (landed_day - F.unix_date("created")).alias("age_days")).agg(F.count("*").alias("n_postings"))
    country = Window.partitionBy("country")
    total = F.sum("n_postings").over(country)
    up_to = F.sum("n_postings").over(country.orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return aged.select(
        "country", "age_days", "n_postings", pct("n_postings", total).alias("pct_of_country"), pct(up_to, total).alias("pct_up_to"),
    ).orderBy("country", "age_days")


def posting_history(files: DataFrame) -> DataFrame:
    """One row per version of a posting: its number, when it held, and what the posting said.

    A version starts at the first sighting and whenever any value differs from the
    sighting before. Of copies seen at the same instant, the first by file name and
    position counts.
    """
    copies = raw_postings(files, ["landed_at"]).where("id IS NOT NULL").select(
        "id", "landed_at", "file_name", "pos",
        F.coalesce("title", F.lit("")).alias("title"), F.coalesce("description", F.lit("")).alias("description"),
        F.col("company_name").alias("company"), "city", parse_created(F.col("created")).alias("created"),
        "salary_min", "salary_max", F.col("predicted").alias("salary_is_predicted"), "contract_time",
    )
    seen = dedup_first(copies, ["id", "landed_at"], ["file_name", "pos"])
    # A promoted posting is seen all the time. Its unchanged sightings go day by day
    # first, so that only what may be a change meets in one task.
    seen = seen.withColumn("day", F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)))
    changes = _changes(_changes(seen, ["id", "day"]), ["id"])
    order = Window.partitionBy("id").orderBy("landed_at")
    return changes.select(
        "id", F.row_number().over(order).cast("bigint").alias("version"),
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(order).alias("valid_to"), *STATE_COLUMNS,
    )


def _changes(seen: DataFrame, keys: list[str]) -> DataFrame:
    """The sightings that differ from the one before them, and each group's first."""
    state = F.struct(*STATE_COLUMNS)
    before = F.lag(state).over(Window.partitionBy(*keys).orderBy("landed_at"))
    return seen.withColumn("same", state.eqNullSafe(before)).where("NOT same").drop("same")


def posting_lifetimes(files: DataFrame) -> DataFrame:
    """Per country: the share of postings still listed after a number of days, those still open included.

    A day on which pages of a country landed counts as a collection of that country. A
    posting closed at the first collection after the last one that held it; without a
    later collection it is still open and counts as long as it was watched (the
    Kaplan-Meier estimate). Returns ``country``, ``days_open``, ``n_at_risk`` (postings
    watched for this long), ``n_closed`` and ``share_still_open`` for every number of days
    at which a posting closed. Days are those of UTC.
    """
    spark = files.sparkSession
    day = F.floor(F.unix_seconds("landed_at") / 86_400).cast("int").alias("day")
    target = work_dir(spark, "listed-days")
    pages = explode_postings(accepted_pages(files, ("landed_at",)), ("landed_at",), outer=True)
    pages.select("country", "id", day).distinct().write.parquet(target)
    listed = spark.read.parquet(target)
    # A country has at most one collection a day, so the set stays small.
    collections = listed.groupBy("country").agg(F.collect_set("day").alias("days"))
    spans = listed.where("id IS NOT NULL").groupBy("country", "id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    ended = spans.join(collections, "country").withColumn("closed", F.array_min(F.filter("days", lambda d: d > F.col("last"))))
    lengths = ended.select("country", (F.coalesce("closed", "last") - F.col("first")).cast("long").alias("days_open"), F.col("closed").isNotNull().alias("is_closed"))
    counts = lengths.groupBy("country", "days_open").agg(F.count("*").alias("n"), F.count_if("is_closed").alias("n_closed"))
    longer = Window.partitionBy("country").orderBy(F.desc("days_open"))
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_closed > 0")
    so_far = Window.partitionBy("country").orderBy("days_open")
    still = F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(so_far)
    return at_risk.select("country", "days_open", "n_at_risk", "n_closed", still.alias("share_still_open")).orderBy("country", "days_open")
