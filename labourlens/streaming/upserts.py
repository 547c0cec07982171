"""Jobs and job tags kept current while page files land.

The kept copy of each posting id is maintained by a streaming aggregation,
``groupBy(id).agg(min(struct(file_name, pos, ...)))``, in update mode: Spark's
state store holds the best copy per id and each micro-batch emits only the ids its
rows touched, with their (possibly new) best copy. A late file whose copy sorts
first therefore replaces the kept copy, and repeated file rows change nothing.

Each micro-batch's output is written as one partition of an upsert log,
``<root>/upserts/batch=<id>``, in overwrite mode, so a batch that is re-run after a
failure rewrites the same partition (exactly once together with the checkpoint).
The current tables are a merge-on-read view of the log: per id, the row with the
smallest ``(file_name, pos)``, which is always its latest write. ``compact``
folds the log into a fresh base table.

Files whose content is not valid JSON go to ``<root>/rejected`` through a second,
append-only stream with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.functions import dictionary as D
from labourlens.functions.numeric import whole
from labourlens.operators.dedup import dedup_first
from labourlens.operators.medians import histogram_medians
from labourlens.plans.transform import (
    JOBS_COLUMNS,
    SKILLS_COLUMN,
    parse_created,
    salary_mid,
    search_text,
    with_euro_salary,
)
from labourlens.sources.landing import parse_pages, raw_postings

# The postings whose salary medians are kept: all, junior ones, and those whose employer states the salary.
SALARY_COHORTS = ("all", "junior", "stated")

# Raw fields of a posting copy, ordered so that the smallest struct is the kept copy.
COPY_FIELDS = (
    "file_name", "pos", "country", "search_query", "title", "description", "created",
    "company_name", "city", "salary_min", "salary_max", "predicted", "contract_time", "redirect_url",
)


def kept_copies(files: DataFrame, fields=COPY_FIELDS) -> DataFrame:
    """Per id, the copy with the smallest ``(file_name, pos)`` (works on batch and streaming input)."""
    copies = raw_postings(files).filter(F.col("id").isNotNull())
    best = copies.groupBy("id").agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("kept"))
    return best.select("id", *[F.col("kept." + c).alias(c) for c in fields])


def jobs_from_copies(copies: DataFrame, rates: DataFrame) -> DataFrame:
    """Derive the jobs columns and tags from kept raw copies; provenance ``file_name, pos`` is kept."""
    title = F.coalesce(F.col("title"), F.lit(""))
    description = F.coalesce(F.col("description"), F.lit(""))
    base = copies.select(
        "id", title.alias("title"), F.col("company_name").alias("company"), "country", "city",
        parse_created(F.col("created")).alias("created"), description.alias("description"),
        "salary_min", "salary_max", F.col("predicted").alias("salary_is_predicted"), "contract_time",
        F.col("redirect_url").alias("url"), "search_query",
        salary_mid(F.col("salary_min"), F.col("salary_max")).alias("salary_mid"),
        "file_name", "pos",
    )
    jobs = with_euro_salary(base, rates).select(
        *[c for c in JOBS_COLUMNS if c not in ("is_junior", "is_remote")], "file_name", "pos"
    )
    text = search_text(F.col("title"), F.col("description"))
    tagged = D.with_flags_and_tags(jobs, "title", text, SKILLS_COLUMN)
    return tagged.select(*JOBS_COLUMNS, SKILLS_COLUMN, "file_name", "pos")


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start ``writer``; a new stateful query gets ``state_partitions`` state partitions.

    The number is fixed in the checkpoint at a query's first start (later starts keep
    it); a streaming query copies the session's settings when it starts, so the
    setting is restored right after.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _log_path(root: str) -> str:
    return root.rstrip("/") + "/upserts"


def current_tagged_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The maintained jobs (with tags and provenance): latest upsert per id."""
    log = spark.read.parquet(_log_path(root)).drop("batch")
    return dedup_first(log, "id", ["file_name", "pos"])


def current_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The maintained ``jobs`` table."""
    return current_tagged_jobs(spark, root).select(*JOBS_COLUMNS)


def current_job_skills(spark: SparkSession, root: str) -> DataFrame:
    """The maintained ``job_skills`` table: the tags of each id's current copy only."""
    tagged = current_tagged_jobs(spark, root)
    return tagged.select(F.col("id").alias("job_id"), F.explode(SKILLS_COLUMN).alias("skill"))


def compact(spark: SparkSession, root: str, target: str) -> None:
    """Write the current view of the log as a single base table under ``target``."""
    current_tagged_jobs(spark, root).write.mode("overwrite").parquet(target)


def start_jobs_stream(files: DataFrame, rates: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True, state_partitions: int | None = None):
    """Start the streams that maintain jobs, tags and the rejected-file list under ``root``.

    Returns the two started queries (upserts, rejected files).
    """
    log = _log_path(root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = jobs_from_copies(batch, rates)
        rows.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    upserts = (
        kept_copies(files).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.rstrip("/") + "/upserts")
        .foreachBatch(upsert)
    )
    rejected = (
        parse_pages(files).filter(F.col("name_ok") & ~F.col("valid_json"))
        .select("file_name", "country", "search_query", "page", "content_length")
        .writeStream.format("parquet").outputMode("append")
        .option("path", root.rstrip("/") + "/rejected")
        .option("checkpointLocation", checkpoint.rstrip("/") + "/rejected")
    )
    if available_now:
        upserts = upserts.trigger(availableNow=True)
        rejected = rejected.trigger(availableNow=True)
    spark = files.sparkSession
    return start_with_state_partitions(upserts, spark, state_partitions), rejected.start()


def copy_changes(landed: DataFrame, root: str, batch_id: int, spark: SparkSession) -> DataFrame:
    """Changes of the kept copies by a micro-batch: each new one with ``sign`` +1, the one it replaces with -1.

    ``landed`` has ``id``, ``file_name``, ``pos`` and a few narrow columns; of an id's copies,
    that with the smallest ``(file_name, pos)`` is kept. Sums over ``sign`` therefore count
    every posting once, under its current copy. Copies that do not sort first give nothing.

    Kept copies are logged in ``root/kept/batch=<id>``, each with the copy it replaced. A
    batch reads earlier batches only, so a re-run gives the same changes. Later steps run in
    ``spark``, as plans of a stream's own session do not adapt to the sizes of their inputs.
    """
    order = ["file_name", "pos"]
    copy = [c for c in landed.columns if c != "id"]
    best = dedup_first(landed, "id", order)
    best.write.mode("overwrite").parquet(f"{root}/landed")
    best = spark.read.schema(best.schema).parquet(f"{root}/landed")
    if batch_id > 0:
        log = spark.read.parquet(f"{root}/kept").where(F.col("batch") < batch_id).select("id", *copy)
        before = dedup_first(log.join(best.select("id"), "id", "left_semi"), "id", order)
    else:
        before = best.limit(0)
    before = before.select("id", F.struct(*copy).alias("replaced"))
    sorts_first = F.struct(*order) < F.struct(*[F.col(f"replaced.{c}").alias(c) for c in order])
    kept = best.join(before, "id", "left").where(F.col("replaced").isNull() | sorts_first)
    kept.write.mode("overwrite").parquet(f"{root}/kept/batch={batch_id}")
    kept = spark.read.schema(kept.schema).parquet(f"{root}/kept/batch={batch_id}")
    taken_back = kept.where("replaced IS NOT NULL").select("replaced.*", F.lit(-1).alias("sign"))
    return kept.select(*copy, F.lit(1).alias("sign")).union(taken_back)


def overview_copies(files: DataFrame) -> DataFrame:
    """Every posting copy with an id, reduced to what the overview needs (batch or streaming input)."""
    return raw_postings(files).filter(F.col("id").isNotNull()).select(
        "id", "file_name", "pos", "country",
        D.is_junior(F.coalesce(F.col("title"), F.lit(""))).alias("is_junior"),
        D.is_remote(search_text(F.col("title"), F.col("description"))).alias("is_remote"),
        salary_mid(F.col("salary_min"), F.col("salary_max")).isNotNull().alias("has_salary"),
    )


def tag_copies(files: DataFrame) -> DataFrame:
    """Every posting copy with an id, reduced to its country and its tags, one a line (batch or streaming input)."""
    copies = raw_postings(files).filter(F.col("id").isNotNull()).select("id", "file_name", "pos", "country", "title", "description")
    tagged = D.with_flags_and_tags(copies, "title", search_text(F.col("title"), F.col("description")), SKILLS_COLUMN)
    return tagged.select("id", "file_name", "pos", "country", F.array_join(SKILLS_COLUMN, "\n").alias("tags"))


def salary_copies(files: DataFrame, rates: DataFrame) -> DataFrame:
    """Every posting copy with an id, reduced to what the salary medians need (batch or streaming input)."""
    copies = raw_postings(files).filter(F.col("id").isNotNull()).select(
        "id", "file_name", "pos", "country", D.is_junior(F.coalesce(F.col("title"), F.lit(""))).alias("is_junior"),
        F.col("predicted").alias("salary_is_predicted"), salary_mid(F.col("salary_min"), F.col("salary_max")).alias("salary_mid"),
    )
    return with_euro_salary(copies, rates).drop("salary_mid")


def medians_from_totals(totals: DataFrame) -> DataFrame:
    """The salary medians from running counts per (country, cohort, salary ``v``), where the cohort "" counts all postings."""
    t = totals.filter(F.col("jobs") > 0)
    values = t.filter(F.col("cohort") != "")
    cohorts = histogram_medians(values, ["country", "cohort"], "v", "jobs", "m", "n").groupBy("country").agg(
        *[F.max(F.when(F.col("cohort") == name, F.col(of))).alias(f"{name}_{of}") for name in SALARY_COHORTS for of in ("m", "n")]
    )
    return t.filter(F.col("cohort") == "").select("country").join(cohorts, "country", "left").select(
        "country",
        whole("all_m").alias("median_salary_eur_all"),
        whole("junior_m").alias("median_salary_eur_junior"),
        whole("stated_m").alias("median_salary_eur_non_predicted"),
        F.coalesce("all_n", F.lit(0)).cast("bigint").alias("n_with_salary"),
        F.coalesce("stated_n", F.lit(0)).cast("bigint").alias("n_non_predicted"),
    ).orderBy(F.col("median_salary_eur_all").desc_nulls_last(), "country")


def overview_from_totals(totals: DataFrame) -> DataFrame:
    """The country overview from per-country running counts."""
    t = totals.filter(F.col("jobs") > 0)
    from labourlens.functions.numeric import pct

    return t.select(
        "country",
        F.col("jobs").alias("total_jobs"),
        pct("junior", "jobs").alias("pct_junior"),
        pct("remote", "jobs").alias("pct_remote"),
        pct("salaried", "jobs").alias("pct_with_salary"),
    ).orderBy(F.col("total_jobs").desc(), "country")


def demand_from_totals(totals: DataFrame) -> DataFrame:
    """Skill demand from running counts per (country, skill), where the skill "" counts all postings of the country."""
    from labourlens.functions.numeric import pct

    everyone = totals.where("skill = ''").select("country", F.col("jobs").alias("country_job_count"))
    return totals.where("skill != '' AND jobs > 0").join(everyone, "country").select(
        "country", "skill", F.col("jobs").alias("skill_job_count"), "country_job_count",
        pct("jobs", "country_job_count").alias("pct_of_country_postings"),
    ).orderBy("country", F.desc("pct_of_country_postings"), "skill")


def _start_totals(copies: DataFrame, counted: Callable[[DataFrame], DataFrame], keys: list[str], counts: dict[str, Column],
                  report: Callable[[DataFrame], DataFrame], out: str, root: str, checkpoint: str, available_now: bool,
                  state_partitions: int | None):
    """Start a stream that adds up ``counts`` per ``keys`` and writes ``report`` of the sums to ``root/out``.

    What is counted are the rows that ``counted`` makes of the changes of the kept
    ``copies``. After micro-batch ``b`` the running sums are written to
    ``root/totals/batch=b`` (those of batch ``b - 1`` plus this batch's changes); a
    re-run batch rewrites the same version from the same input.
    """
    base, spark = root.rstrip("/"), copies.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = counted(copy_changes(batch, base, batch_id, spark))
        delta = changes.groupBy(*keys).agg(*[F.sum(count).alias(name) for name, count in counts.items()])
        if batch_id > 0:
            delta = spark.read.parquet(f"{base}/totals/batch={batch_id - 1}").unionByName(delta)
        totals = delta.groupBy(*keys).agg(*[F.sum(name).cast("bigint").alias(name) for name in counts])
        totals.write.mode("overwrite").parquet(f"{base}/totals/batch={batch_id}")
        current = spark.read.parquet(f"{base}/totals/batch={batch_id}")
        report(current).write.mode("overwrite").parquet(f"{base}/{out}")

    writer = copies.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(writer, spark, state_partitions)


def start_overview_stream(files: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                          state_partitions: int | None = None):
    """Start the stream that keeps the per-country overview current in ``root/overview``."""
    sign = F.col("sign")
    counts = {
        "jobs": sign, "junior": sign * F.col("is_junior").cast("int"),
        "remote": sign * F.col("is_remote").cast("int"), "salaried": sign * F.col("has_salary").cast("int"),
    }
    return _start_totals(overview_copies(files), lambda changes: changes, ["country"], counts, overview_from_totals, "overview",
                         root, checkpoint, available_now, state_partitions)


def start_demand_stream(files: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                        state_partitions: int | None = None):
    """Start the stream that keeps skill demand per country current in ``root/demand``.

    When a posting's kept copy is replaced, the old copy's tags are taken back.
    """
    # Every posting counts once under "" and once under each of its tags.
    tags = F.array_distinct(F.concat(F.array(F.lit("")), F.split("tags", "\n")))
    return _start_totals(tag_copies(files), lambda changes: changes.select("country", "sign", F.explode(tags).alias("skill")),
                         ["country", "skill"], {"jobs": F.col("sign")}, demand_from_totals, "demand",
                         root, checkpoint, available_now, state_partitions)


def start_medians_stream(files: DataFrame, rates: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                         state_partitions: int | None = None):
    """Start the stream that keeps the exact salary medians per country current in ``root/medians``.

    What is kept is how many postings have each salary, so a replaced copy's salary is
    taken back like any other count, and the medians stay exact.
    """
    cohort = {"all": F.lit(True), "junior": F.col("is_junior"), "stated": F.col("salary_is_predicted") == F.lit(False)}
    salary = F.col("salary_eur")
    counted = [F.struct(F.lit("").alias("cohort"), F.lit(None).cast("double").alias("v"))]
    counted += [
        F.when(salary.isNotNull() & cohort[name], F.struct(F.lit(name).alias("cohort"), salary.alias("v"))) for name in SALARY_COHORTS
    ]
    values = F.inline(F.array_compact(F.array(*counted)))
    return _start_totals(salary_copies(files, rates), lambda changes: changes.select("country", "sign", values),
                         ["country", "cohort", "v"], {"jobs": F.col("sign")}, medians_from_totals, "medians",
                         root, checkpoint, available_now, state_partitions)
