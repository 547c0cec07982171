"""One function per named query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of Parquet tables (``page_files``, ``currency_rates``,
``search_grid``). Each function reads what it needs and returns a DataFrame;
nothing is collected to the driver.

The analyses share the tagged jobs table, materialised once per input under the
checkpoint folder (``tagged_jobs``). Queries whose job includes writing an output
(the jobs export, the quarantine, the resume plan, the BI feeds, the written
tables checked for key violations) write it to a new folder there and return what
they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from labourlens.plans import employers as Em
from labourlens.plans import fetch as F_
from labourlens.plans import findings as Fi
from labourlens.plans import history as H
from labourlens.plans import premium as P
from labourlens.plans import publish as Pub
from labourlens.plans import reports as Rep
from labourlens.plans import skills as S
from labourlens.plans import transform as T
from labourlens.session import work_dir
from labourlens.sources import landing as L


def page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed-files table of ``data_dir`` (file name, whole text, landing time)."""
    return L.read_page_files(spark, data_dir)


def currency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed conversion rates to euros, one row per country."""
    return L.read_table(spark, data_dir, "currency_rates")


# Functions here that return inputs or intermediate tables rather than a report.
INPUT_HELPERS = ("page_files", "currency_rates", "read_pages", "tagged_jobs", "raw_postings_once", "page_stats")

# Materialised tagged jobs per (application, input folder, input signature).
_MATERIALISED: dict[tuple, DataFrame] = {}


def _input_signature(spark: SparkSession, data_dir: str) -> tuple | None:
    """Size, file count and modification time of the input tables; None when the file system is not reachable."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        sig = []
        for name in ("page_files", "currency_rates"):
            path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
            fs = path.getFileSystem(conf)
            summary = fs.getContentSummary(path)
            sig.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
        return tuple(sig)
    except Exception:
        return None


def _once(spark: SparkSession, data_dir: str, purpose: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """What ``build`` returns, written once per session and input to a new folder under the checkpoint folder."""
    signature = _input_signature(spark, data_dir)
    if signature is None:
        # Without a way to tell whether the inputs changed, nothing is reused.
        return build()
    key = (purpose, spark.sparkContext.applicationId, data_dir.rstrip("/"), signature)
    if key not in _MATERIALISED:
        target, table = work_dir(spark, purpose), build()
        table.write.partitionBy(*partition_by).parquet(target)
        _MATERIALISED[key] = spark.read.schema(table.schema).parquet(target).select(*table.columns)
    return _MATERIALISED[key]


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postings of all well-named pages, each file counted once, parsed once per session and input."""
    return _once(spark, data_dir, "pages", lambda: L.read_pages(L.read_page_files_once(spark, data_dir)))


def tagged_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagged jobs of ``data_dir``, materialised once per session and input.

    The first call runs the transform and writes its result as Parquet, partitioned
    by country; later calls with unchanged inputs read that table. Analyses then start
    from a pruned columnar scan (a country filter reads one partition folder) instead of
    re-parsing pages, and the lineage is cut, so a lost executor re-reads a file instead
    of recomputing the transform.
    """
    return _once(spark, data_dir, "jobs", lambda: T.tag_postings(raw_postings_once(spark, data_dir), currency_rates(spark, data_dir)), ["country"])


def forget_materialised() -> None:
    """Drop the record of materialised inputs (their files stay in the checkpoint folder)."""
    _MATERIALISED.clear()


def frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills on at least fifty distinct postings: the support filter of the premium."""
    return P.frequent_skills(tagged_jobs(spark, data_dir))


def jobs_without_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each frequent skill, every posting that lacks it: the premium's comparison cohort."""
    return P.jobs_without_skill(tagged_jobs(spark, data_dir))


def skill_premium_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skill premium computed within each country."""
    return P.skill_premium_by_country(tagged_jobs(spark, data_dir))


def approx_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled skill premium with approximate medians (bounded rank error)."""
    return P.approx_skill_premium(tagged_jobs(spark, data_dir))


def explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per result element of the accepted, parseable page files."""
    return raw_postings_once(spark, data_dir).select(*L.POSTING_COLUMNS)


def raw_postings_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting of the accepted pages, each landed file counted once, with derived raw fields."""
    return read_pages(spark, data_dir).where("pos IS NOT NULL").drop("valid_json", "content_length")


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One narrow row per distinct accepted page file: name parts, result count, hit estimate."""
    return L.page_stats(page_files(spark, data_dir))


def transform_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole transform into a new folder under the checkpoint folder; return the jobs table written there."""
    rates = L.read_table(spark, data_dir, "currency_rates")
    pages, tagged = read_pages(spark, data_dir), tagged_jobs(spark, data_dir)
    return Pub.run_transform(page_files(spark, data_dir), rates, work_dir(spark, "transform"), pages=pages, tagged=tagged).jobs


def tag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (job_id, skill) tag rows of the jobs table."""
    return T.skills_table(tagged_jobs(spark, data_dir))


def tag_r_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: whether its text mentions the R language by the context rule."""
    return T.has_r_table(tagged_jobs(spark, data_dir))


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed file name, classified as a page file or not, with its parts."""
    return L.page_metadata(page_files(spark, data_dir))


def split_corrupt_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-named landed files whose content is not exactly one JSON value."""
    return L.split_corrupt_pages(page_files(spark, data_dir))


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (country, phrase): landed files, records, hit estimate and first short page."""
    return F_.page_audit(page_stats(spark, data_dir))


def plan_fetch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page audit and the pending request list to a new folder; return the list."""
    grid = L.read_table(spark, data_dir, "search_grid")
    return Pub.write_resume_plan(grid, page_files(spark, data_dir), work_dir(spark, "resume"))


def postings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-pager's chart series: postings per upper-case country."""
    return Rep.postings_by_country(tagged_jobs(spark, data_dir))


def country_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-pager's country pivot: postings and unrounded median euro salary."""
    return Rep.country_pivot(tagged_jobs(spark, data_dir))


def skill_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-pager's skill pivot: the fifteen most mentioned skills."""
    return Rep.skill_pivot(T.skills_table(tagged_jobs(spark, data_dir)))


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of all postings."""
    return Fi.country_share(tagged_jobs(spark, data_dir))


def junior_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: how much lower the junior median salary is than the overall median."""
    return Fi.junior_discount(tagged_jobs(spark, data_dir))


def skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of postings with at least one skill tag."""
    return Fi.skill_coverage(tagged_jobs(spark, data_dir))


def predicted_salary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: the share of postings whose salary is the source's estimate."""
    return Fi.predicted_salary_share(tagged_jobs(spark, data_dir))


def publish_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three CSV feeds to a new folder under the checkpoint folder; return the long skills export."""
    return Pub.publish_exports(tagged_jobs(spark, data_dir), work_dir(spark, "exports"))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: salaried postings per 10,000-euro band and their share."""
    return Fi.salary_bands(tagged_jobs(spark, data_dir))


def employer_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer names that differ only by case or outer spaces, with their spellings."""
    return Fi.employer_variants(tagged_jobs(spark, data_dir))


def posting_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: how many days old postings are when their kept copy lands."""
    return H.posting_age(page_files(spark, data_dir))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting's versions across landings, with the time each held."""
    return H.posting_history(page_files(spark, data_dir))


def phrase_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (country, phrase): postings that no other search finds, per landed file."""
    return F_.phrase_yield(page_audit(spark, data_dir), L.raw_postings(page_files(spark, data_dir)))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each skill, the other skills that the same postings ask for."""
    return S.skill_pairs(tagged_jobs(spark, data_dir))


def adjusted_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each frequent skill adds to pay with country, junior level and other skills held equal."""
    return S.adjusted_skill_premium(tagged_jobs(spark, data_dir))


def premium_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each skill of the premium: the range in which the salary difference surely lies."""
    return P.premium_ranges(tagged_jobs(spark, data_dir))


def unseen_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: an estimate of the postings that no search has found yet."""
    return F_.unseen_postings(page_audit(spark, data_dir), raw_postings_once(spark, data_dir))


def plan_daily_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outstanding page requests of each day, the most promising first; return them all."""
    grid = L.read_table(spark, data_dir, "search_grid")
    return Pub.write_daily_fetches(grid, page_files(spark, data_dir), phrase_yield(spark, data_dir), work_dir(spark, "daily-fetches"))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: the share of postings still listed after a number of days."""
    return H.posting_lifetimes(page_files(spark, data_dir))


def resolve_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of an employer's name with the employer that it stands for."""
    return Em.resolve_employers(tagged_jobs(spark, data_dir))
