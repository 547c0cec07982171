"""Bookkeeping of the page download: per-list audit and the resume list.

Pages of one (country, phrase) form a result list, page 1 first; the first page
holding fewer results than the page size ends the list. These operators work on
narrow per-file summaries (``page_stats``), never on page content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourlens.config import CALLS_A_DAY, DEFAULT_PAGE_SIZE
from labourlens.functions.text import slug
from labourlens.sources.landing import parse_pages, page_results


def page_audit(page_stats: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Per (country, phrase): landed files, records, the largest hit estimate and the first short page."""
    return page_stats.groupBy("country", "search_query").agg(
        F.count(F.lit(1)).alias("files_landed"),
        F.coalesce(F.sum("n_results"), F.lit(0)).cast("bigint").alias("records"),
        F.max("count_estimate").alias("count_estimate"),
        F.min(F.when(F.col("n_results") < page_size, F.col("page"))).alias("first_short_page"),
    )


def page_file_name(country, search_query, page):
    """The file name a grid page is saved under: ``{country}_{slug}_p{page}.json``."""
    return F.format_string("%s_%s_p%d.json", country, slug(search_query), page)


def grid_pages(grid: DataFrame) -> DataFrame:
    """Every page 1..max_pages of every grid pair, with its file name; repeated grid rows count once."""
    pages = grid.dropDuplicates(["country", "search_query"]).select(
        "country", "search_query", "results_per_page",
        F.explode(F.when(F.col("max_pages") >= 1, F.sequence(F.lit(1).cast("bigint"), F.col("max_pages").cast("bigint")))).alias("page"),
    )
    return pages.withColumn("file_name", page_file_name(F.col("country"), F.col("search_query"), F.col("page")))


def plan_fetch_resume(grid: DataFrame, files: DataFrame) -> DataFrame:
    """``outstanding_pages`` that never landed, in list order."""
    return outstanding_pages(grid, files).where("NOT rejected").select("country", "search_query", "page", "file_name").orderBy(
        "country", "search_query", "page"
    )


def outstanding_pages(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Grid pages still to request: not landed, and not past the end of their list.

    A page is landed when a file of exactly its name exists. If its content is not valid
    JSON, it is returned too, with ``rejected`` set, as it has to be requested again. A
    list ends at the smallest landed page whose content parses and holds fewer
    results than the grid's page size (missing or null results count as zero).

    The grid's pages are the small side: landed files are first reduced to those
    named like a grid page (a semi join the planner broadcasts by size), so only
    those files are parsed, once, and the landing table is never shuffled whole.
    """
    pages = grid_pages(grid)
    in_grid = files.join(pages.select("file_name"), "file_name", "left_semi")
    landed = parse_pages(in_grid).select(
        "file_name",
        F.when(F.col("valid_json"), F.coalesce(F.array_size(page_results(F.col("doc"))), F.lit(0))).alias("n_results"),
    ).groupBy("file_name").agg(F.lit(True).alias("_landed"), F.max("n_results").alias("n_results"))
    seen = pages.join(landed, "file_name", "left")
    short = F.col("n_results").isNotNull() & (F.col("n_results") < F.col("results_per_page"))
    ends = seen.groupBy("country", "search_query").agg(F.min(F.when(short, F.col("page"))).alias("_end"))
    pending = (
        seen.filter(F.col("_landed").isNull() | F.col("n_results").isNull())
        .join(ends, ["country", "search_query"], "left")
        .filter(F.col("_end").isNull() | (F.col("page") <= F.col("_end")))
    )
    return pending.select(
        "country", "search_query", F.col("page").cast("bigint").alias("page"), "file_name", "results_per_page", F.col("_landed").isNotNull().alias("rejected")
    )


def plan_daily_fetches(outstanding: DataFrame, yields: DataFrame, calls_a_day: int = CALLS_A_DAY) -> DataFrame:
    """All outstanding page requests in the order that promises most new postings, spread over days.

    ``outstanding`` comes from ``outstanding_pages``, ``yields`` from ``phrase_yield``. A
    search's k-th further page promises ``(exclusive_ids + results_per_page) /
    (files_landed + k)`` new postings: what its pages brought so far that no other search
    found, with one full page assumed beforehand. So a search that was never tried comes
    early, and each further page of a search promises less. The requests are at most the
    grid's pages, a list that is ordered as one.
    """
    found = yields.select("country", F.col("search_query").alias("_phrase"), "exclusive_ids", "files_landed")
    # File names spell a phrase without its punctuation.
    spelt = outstanding.withColumn("_phrase", F.translate(slug(F.col("search_query")), "_", " "))
    further = F.row_number().over(Window.partitionBy("country", "search_query").orderBy("page"))
    promised = (F.coalesce("exclusive_ids", F.lit(0)) + F.col("results_per_page")) / (F.coalesce("files_landed", F.lit(0)) + F.col("_further"))
    rated = spelt.withColumn("_further", further).join(found, ["country", "_phrase"], "left").withColumn("expected_new", promised.cast("double"))
    call = F.row_number().over(Window.orderBy(F.desc("expected_new"), "country", "search_query", "page")).cast("bigint")
    numbered = rated.withColumn("call_no", call).withColumn("fetch_day", F.ceil(F.col("call_no") / calls_a_day).cast("bigint"))
    return numbered.select("call_no", "fetch_day", "country", "search_query", "page", "file_name", "expected_new").orderBy("call_no")


def unseen_postings(audit: DataFrame, postings: DataFrame) -> DataFrame:
    """Per country: an estimate of how many postings no search has found yet, with its standard error.

    Many postings found by one search only mean that many are found by none; few that two
    searches share mean the same. This is the bias-corrected Chao2 estimate, a cautious
    lower figure, with each search phrase as one sample of the country's postings. With
    a single phrase there is no overlap to judge by, and the estimate is null.

    ``audit`` comes from ``page_audit``; ``postings`` has ``id``, ``country`` and
    ``search_query``, copies included. A posting's set of phrases is at most the request grid.
    """
    searches = audit.groupBy("country").agg(F.count_distinct("search_query").alias("n_searches"))
    ids = postings.where("id IS NOT NULL").groupBy("country", "id").agg(F.size(F.collect_set("search_query")).alias("phrases"))
    found = ids.groupBy("country").agg(
        F.count("*").alias("n_found"), F.count_if(F.col("phrases") == 1).alias("n_once"), F.count_if(F.col("phrases") == 2).alias("n_twice")
    )
    counts = searches.join(found, "country", "left").fillna(0, ["n_found", "n_once", "n_twice"])
    m, once, twice = (F.col(c).cast("double") for c in ("n_searches", "n_once", "n_twice"))
    a = F.when(m > 1, (m - 1) / m)
    unseen = a * once * (once - 1) / (2 * (twice + 1))
    variance = (
        unseen + a**2 * once * (2 * once - 1) ** 2 / (4 * (twice + 1) ** 2) + a**2 * once**2 * twice * (once - 1) ** 2 / (4 * (twice + 1) ** 4)
    )
    total = F.col("n_found") + F.col("n_unseen")
    return counts.select("*", unseen.alias("n_unseen"), F.sqrt(variance).alias("std_error")).withColumn(
        "pct_found", F.when(total > 0, 100.0 * F.col("n_found") / total)
    ).orderBy("country")


def phrase_yield(audit: DataFrame, postings: DataFrame) -> DataFrame:
    """Per (country, phrase): the posting ids it found, those that no other pair found, and these per landed file.

    ``audit`` comes from ``page_audit``; ``postings`` has ``id``, ``country`` and
    ``search_query``, copies included. An id's set of pairs is at most the request grid,
    and is combined inside each map task, so an id on every page stays small.
    """
    found = postings.where("id IS NOT NULL").groupBy("id").agg(F.collect_set(F.struct("country", "search_query")).alias("pairs"))
    ids = found.select(F.explode("pairs").alias("pair"), (F.size("pairs") == 1).alias("alone")).groupBy("pair").agg(
        F.count("*").alias("distinct_ids"), F.count_if("alone").alias("exclusive_ids")
    )
    both = audit.select("country", "search_query", "files_landed").join(ids.select("pair.*", "distinct_ids", "exclusive_ids"), ["country", "search_query"], "left")
    both = both.fillna(0, ["distinct_ids", "exclusive_ids"]).withColumn("exclusive_per_file", F.col("exclusive_ids") / F.col("files_landed"))
    return both.orderBy(F.desc("exclusive_per_file"), "country", "search_query")
