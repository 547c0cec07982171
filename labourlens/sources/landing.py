"""Landed search-result pages.

A landing folder holds one JSON document per request, named
``{country}_{slug}_p{page}.json``. Here it arrives as a table with one row per
landed file (``file_name``, ``content``, ``landed_at``); the same file may appear
as several identical rows. Operators in this module classify the names, parse the
content strictly, and unnest the ``results`` array into one row per posting.

Design notes:

- Content is read as a stream into the array of results, each element a VARIANT; fields
  are then read with their JSON type checked, so a field of unexpected type nulls only
  itself. Only an element has to fit one VARIANT, so a page may have any size.
- The collector writes numbers that are not finite as ``NaN``, ``Infinity`` and
  ``-Infinity``. Outside strings these count as numbers: ``NaN`` reads as null.
- Spark's JSON readers ignore text after a complete value. To reject such pages,
  the content is put before a marker in a list; only when the content is exactly one
  JSON value (surrounding white space allowed) is the marker the list's second element.
- Repeated rows of one file produce identical postings. Operators that count rows
  drop the repeats on narrow per-file summaries; the jobs transform needs no such
  step, because repeated copies collapse in the per-id dedup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.config import PAGE_FILE_NAME
from labourlens.functions.text import WHITESPACE_CHARS, blank_to_null
from labourlens.session import work_dir
from labourlens.sources import json_fields as J

# Marker appended after the content; only a complete single JSON value leaves it as the second element.
END_MARKER = "#labourlens-end-of-content#"

# Strict JSON, and what is read of a page.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PAGE = "struct<count:variant,results:array<variant>>"
# A whole JSON string, other text, or the quote of a string that does not end.
_STRING_OR_OTHER = r'"(?:[^"\\]++|\\.)*+"|[^"]++|"'

PAGE_FILES_COLUMNS = ("file_name", "content", "landed_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed files table: ``file_name``, ``content``, ``landed_at``."""
    return read_table(spark, data_dir, "page_files").select(*PAGE_FILES_COLUMNS)


def read_page_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed files table with one row per file name.

    Surplus rows are found by a scan of the names alone and written as a small table of
    row places. The planner broadcasts it if its size allows, so page texts are not shuffled.
    """
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row")]
    names = read_table(spark, data_dir, "page_files").select("file_name", F.struct(*place).alias("place"))
    repeated = names.groupBy("file_name").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    target = work_dir(spark, "repeated-files")
    names.join(repeated, "file_name").where("place != first").select("place.*").write.parquet(target)
    surplus = spark.read.schema("path string, row bigint").parquet(target)
    placed = read_table(spark, data_dir, "page_files").select(*PAGE_FILES_COLUMNS, *place)
    return placed.join(surplus, ["path", "row"], "left_anti").select(*PAGE_FILES_COLUMNS)


def scan_landing_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of landed ``*.json`` files into the landed files table.

    Each file is one row (whole text); ``landed_at`` is the file's modification time.
    """
    raw = (
        spark.read.option("pathGlobFilter", "*.json")
        .text(path, wholetext=True)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("value").alias("content"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    return raw


def ingest_json(spark: SparkSession, json_dir: str, data_dir: str, rates: dict[str, float]) -> None:
    """Append the ``*.json`` files of a folder to the landed files table, and set the euro rates if any are given.

    A file taken in twice counts once, as queries count each file name once. Without
    ``rates``, an existing rate table stays; a missing one is made empty.
    """
    base = data_dir.rstrip("/")
    scan_landing_dir(spark, json_dir).write.mode("append").parquet(f"{base}/page_files.parquet")
    table = spark.createDataFrame(list(rates.items()), "country string, rate_to_eur double")
    table.write.mode("overwrite" if rates else "ignore").parquet(f"{base}/currency_rates.parquet")


def name_parts(file_name: Column) -> dict[str, Column]:
    """Columns ``name_ok, country, search_query, page`` parsed from a file name."""
    ok = file_name.rlike(PAGE_FILE_NAME)
    country = F.when(ok, F.regexp_extract(file_name, PAGE_FILE_NAME, 1))
    phrase = F.when(ok, F.translate(F.regexp_extract(file_name, PAGE_FILE_NAME, 2), "_", " "))
    page = F.when(ok, F.regexp_extract(file_name, PAGE_FILE_NAME, 3).try_cast("bigint"))
    return {"name_ok": F.coalesce(ok, F.lit(False)), "country": country, "search_query": phrase, "page": page}


def page_metadata(files: DataFrame) -> DataFrame:
    """One row per distinct file name: whether it is a page file, and its country, phrase and page.

    Only the name is read. ``p012`` reads as page 12; an upper-case country, another
    extension or a missing ``_p<digits>`` part makes the name not a page file.
    """
    names = files.select("file_name").distinct()
    parts = name_parts(F.col("file_name"))
    return names.select("file_name", *[parts[k].alias(k) for k in ("name_ok", "country", "search_query", "page")])


def standard_numbers(content: Column) -> Column:
    """JSON text with ``NaN`` as null and infinite numbers as numbers beyond the range of a double.

    Text in strings stays. The blanks keep a literal apart from what touches it, so that
    misspelt ones such as ``NaN5`` do not become valid.
    """

    def outside(text: Column) -> Column:
        for literal, number in (("-Infinity", " -1e999 "), ("Infinity", " 1e999 "), ("NaN", " null ")):
            text = F.replace(text, F.lit(literal), F.lit(number))
        return text

    parts = F.regexp_extract_all(content, F.lit(_STRING_OR_OTHER), F.lit(0))
    replaced = F.array_join(F.transform(parts, lambda x: F.when(x.startswith('"'), x).otherwise(outside(x))), "")
    return F.when(content.contains("NaN") | content.contains("Infinity"), replaced).otherwise(content)


def read_page(text: Column) -> Column:
    """``text`` read as a ``page`` and what follows it (``end``); null when it is not exactly one JSON value."""
    whole = F.get_json_object(F.concat(F.lit("["), text, F.lit(f'\n,"{END_MARKER}"]')), "$[1]") == END_MARKER
    return F.when(whole, F.from_json(F.concat(F.lit('{"page":'), text, F.lit(f'\n,"end":"{END_MARKER}"}}')), f"page {_PAGE}, end string", _STRICT))


def valid_page(read: Column) -> Column:
    """A page's ``count`` and ``results`` from what ``read_page`` gives; null when the text is not valid.

    Both are null in a valid value that lacks them, or holds results that are no array.
    """
    empty = F.struct(F.lit(None).cast("variant").alias("count"), F.lit(None).cast("array<variant>").alias("results"))
    return F.when(read["end"] == END_MARKER, F.coalesce(read["page"], empty))


def _allow_duplicate_keys(spark: SparkSession) -> None:
    # JSON objects may repeat a key; the last value wins, as in common JSON readers.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_pages(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Classify names and parse content of every landed file row.

    Returns ``file_name, country, search_query, page, name_ok, valid_json,
    content_length, doc`` (``doc`` comes from ``valid_page``, null when invalid) and the
    columns of ``files`` named in ``carry``. Repeated file rows are kept; callers that
    count decide how to drop them.

    Text and parse are each produced by a one-row generator (``inline`` of a one-element
    array): the optimizer would otherwise inline the parse expression into every column
    and filter that refers to it, parsing each page several times.
    """
    _allow_duplicate_keys(files.sparkSession)
    parts = name_parts(F.col("file_name"))
    named = files.select(
        "file_name",
        parts["name_ok"].alias("name_ok"),
        parts["country"].alias("country"),
        parts["search_query"].alias("search_query"),
        parts["page"].alias("page"),
        F.char_length("content").cast("bigint").alias("content_length"),
        *carry,
        F.inline(F.array(F.struct(standard_numbers(F.col("content")).alias("_text")))),
    )
    kept = ["file_name", "name_ok", "country", "search_query", "page", "content_length", *carry]
    read = named.select(*kept, F.inline(F.array(F.struct(read_page(F.col("_text")).alias("_read")))))
    parsed = read.select(*kept, valid_page(F.col("_read")).alias("doc"))
    return parsed.select(*kept, F.col("doc").isNotNull().alias("valid_json"), "doc")


def accepted_pages(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parsed pages whose name is a page file name and whose content is valid JSON."""
    return parse_pages(files, carry).filter(F.col("name_ok") & F.col("valid_json"))


def page_results(doc: Column) -> Column:
    """The top-level ``results`` array of a page, null when missing, null or not an array."""
    return doc["results"]


def page_stats(files: DataFrame) -> DataFrame:
    """One row per distinct accepted page file: its name parts, result count and the source's hit estimate.

    Repeated rows of a file are identical, so they are dropped here on narrow rows.
    """
    pages = accepted_pages(files)
    stats = pages.select(
        "file_name",
        "country",
        "search_query",
        "page",
        F.coalesce(F.array_size(page_results(F.col("doc"))), F.lit(0)).cast("bigint").alias("n_results"),
        F.coalesce(
            F.array_size(F.filter(page_results(F.col("doc")), lambda e: J.as_string(J.field(e, "$.id")).isNull())),
            F.lit(0),
        ).cast("bigint").alias("n_null_ids"),
        J.as_bigint(F.col("doc.count")).alias("count_estimate"),
    )
    # Copies of a file carry the same values; any() picks one without a sort.
    return stats.groupBy("file_name").agg(
        F.first("country").alias("country"),
        F.first("search_query").alias("search_query"),
        F.first("page").alias("page"),
        F.max("n_results").alias("n_results"),
        F.max("n_null_ids").alias("n_null_ids"),
        F.max("count_estimate").alias("count_estimate"),
    )


def split_corrupt_pages(files: DataFrame) -> DataFrame:
    """Well-named files whose content is not exactly one valid JSON value.

    Pages cut mid-write, zero-length files and text after a complete value are
    listed; pages without ``results`` are not. One row per file name.
    """
    pages = parse_pages(files).filter(F.col("name_ok") & ~F.col("valid_json"))
    return pages.groupBy("file_name").agg(
        F.first("country").alias("country"),
        F.first("search_query").alias("search_query"),
        F.first("page").alias("page"),
        F.max("content_length").alias("content_length"),
    )


POSTING_COLUMNS = (
    "file_name", "country", "search_query", "page", "pos", "id", "title", "description",
    "created", "company_name", "salary_min", "salary_max", "salary_is_predicted",
    "contract_time", "redirect_url",
)


def _predicted_flag(v: Column) -> Column:
    """Integer-like flag as a three-valued boolean: non-zero is true, zero false, other null."""
    s = J.as_string(v)
    ws = "[" + "".join("\\u%04x" % ord(c) for c in WHITESPACE_CHARS) + "]"
    int_text = s.rlike("^" + ws + "*[+-]?[0-9]+" + ws + "*$")
    from_text = F.when(int_text, s.rlike("[1-9]"))
    d = J.as_double(v)
    from_number = F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), F.abs(d) >= 1)
    return F.coalesce(from_text, from_number)


def _city(location: Column) -> Column:
    """Most specific place of a posting: last area entry, else display name, both stripped."""
    is_object = J.json_type(location).startswith("OBJECT")
    area = J.as_array(J.field(location, "$.area"))
    last = F.try_element_at(area, F.lit(-1))
    from_area = blank_to_null(J.as_string(last))
    from_name = blank_to_null(J.as_string(J.field(location, "$.display_name")))
    return F.when(is_object, F.coalesce(from_area, from_name))


# The fields read from each result element, each kept as a VARIANT so its JSON type can be checked.
_ELEMENT_FIELDS = (
    "id", "title", "description", "created", "company", "location", "salary_min", "salary_max",
    "salary_is_predicted", "contract_time", "redirect_url",
)
_ELEMENT_STRUCT = "struct<" + ",".join(f"{f}:variant" for f in _ELEMENT_FIELDS) + ">"


def explode_postings(pages: DataFrame, carry: Sequence[str] = (), outer: bool = False) -> DataFrame:
    """One row per element of each accepted page's ``results`` array, with derived raw fields.

    ``pages`` comes from ``accepted_pages``. Besides the raw text fields this adds
    ``city`` (resolved from the location object) and ``predicted`` (the three-valued
    flag), which need the element's JSON types and are cheapest to derive here.
    Repeated rows of one file are kept. With ``outer``, a page without results gives one
    row, whose ``pos`` is null.

    Each element is cast once to a struct of VARIANT fields (keys match exactly; an
    element that is not an object gives nulls), and every field is type-checked from
    that struct rather than looked up in the element again.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = pages.select(
        "file_name", "country", "search_query", "page", *carry,
        explode(page_results(F.col("doc"))).alias("pos", "e"),
    )
    split = exploded.select(
        "file_name", "country", "search_query", "page", *carry, "pos",
        F.try_variant_get(F.col("e"), "$", _ELEMENT_STRUCT).alias("f"),
    )

    def f(name: str) -> Column:
        return F.col("f." + name)

    return split.select(
        "file_name",
        "country",
        "search_query",
        "page",
        F.col("pos").cast("bigint").alias("pos"),
        J.as_string(f("id")).alias("id"),
        J.as_string(f("title")).alias("title"),
        J.as_string(f("description")).alias("description"),
        J.as_string(f("created")).alias("created"),
        J.as_string(J.field(f("company"), "$.display_name")).alias("company_name"),
        J.as_double(f("salary_min")).alias("salary_min"),
        J.as_double(f("salary_max")).alias("salary_max"),
        J.as_text(f("salary_is_predicted")).alias("salary_is_predicted"),
        J.as_string(f("contract_time")).alias("contract_time"),
        J.as_string(f("redirect_url")).alias("redirect_url"),
        _city(f("location")).alias("city"),
        _predicted_flag(f("salary_is_predicted")).alias("predicted"),
        *carry,
    )


def read_pages(files: DataFrame) -> DataFrame:
    """All that a transform needs of the well-named pages: every posting, and which pages are rejected.

    One row per posting as in ``raw_postings``, and one with a null ``pos`` per page
    without any; ``valid_json`` and ``content_length`` describe the page. Written once,
    it spares further parsing.
    """
    return explode_postings(parse_pages(files).where("name_ok"), ("valid_json", "content_length"), outer=True)


def rejected_pages(pages: DataFrame) -> DataFrame:
    """``split_corrupt_pages`` from the rows of ``read_pages``."""
    return pages.where("NOT valid_json").select("file_name", "country", "search_query", "page", "content_length").dropDuplicates(["file_name"])


def raw_postings(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every posting of every accepted page file, repeated file rows included, with the file columns in ``carry``."""
    return explode_postings(accepted_pages(files, carry), carry)


def postings(files: DataFrame) -> DataFrame:
    """``raw_postings`` with each file counted once: key ``(file_name, pos)``.

    Copies of a repeated file row are identical, so any one is kept.
    """
    return raw_postings(files).dropDuplicates(["file_name", "pos"])


def explode_results(files: DataFrame) -> DataFrame:
    """One row per result element of the accepted, parseable page files, each file counted once."""
    return postings(files).select(*POSTING_COLUMNS)
