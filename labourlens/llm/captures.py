"""Web archives (WARC): writing records, reading them back, and assembling captures.

A capture is one transaction with a web server: the response, the request that led to
it and metadata about it, each a record of its own. Records name the ones they belong to
by ``WARC-Concurrent-To``; assembling follows these links and gives one row per capture.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, digest string, content_type string"
#: Payload characters that are handed on to Spark at a time, about.
PORTION = 8_000_000
MAIN_TYPES = ("response", "revisit", "resource")
_LINE = "\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, upper case: five hexadecimal digits make four base32 digits."""
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def first_with_payload(pages: DataFrame, place: Column) -> DataFrame:
    """For each payload that several pages have: its ``digest`` and the ``first`` page by ``place``, which the others revisit."""
    return pages.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")


def write_archives(records: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write records as gzip-compressed WARC 1.1 files.

    ``records`` has the columns of ``RECORD`` and ``block`` (binary: what follows the
    header). Fields that are null are left out; a null block is empty.
    """
    block = F.coalesce("block", F.lit(b""))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(_LINE)), F.lit(""))

    links = F.transform(F.coalesce("concurrent_to", F.array().cast("array<string>")), lambda x: field("WARC-Concurrent-To", x))
    header = F.concat(
        F.lit(f"WARC/1.1{_LINE}"), field("WARC-Type", F.col("type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("uri")), F.array_join(links, ""),
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Payload-Digest", F.col("digest")),
        field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length(block).cast("string")), F.lit(_LINE),
    )
    # Two line breaks end a record, which is what the text writer puts after each value.
    whole = F.concat(header.cast("binary"), block).cast("string")
    writer = records.select(whole.alias("value")).write.option("lineSep", _LINE * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def records_in(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, plain or gzip-compressed, in order.

    Each is given as the fields of ``RECORD``, the HTTP head (null without one) and the
    payload. Reading ends where the file is cut off or is no WARC.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                return
            fields: dict[str, list[str]] = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields.setdefault(name.strip().lower(), []).append(value.strip())
            one = {name: values[0] for name, values in fields.items()}
            length = int(one.get("content-length", 0))
            payload, head = stream.read(length), None
            if len(payload) < length:
                return
            kind = one.get("content-type")
            if kind and kind.startswith("application/http"):
                start, _, payload = payload.partition(b"\r\n\r\n")
                head = start.decode("utf-8", "replace")
            yield (
                one.get("warc-record-id"), one.get("warc-type"), one.get("warc-target-uri"), one.get("warc-date"),
                fields.get("warc-concurrent-to", []), one.get("warc-refers-to"), one.get("warc-payload-digest"), kind, head, payload,
            )
    except (EOFError, zlib.error, gzip.BadGzipFile, ValueError):
        return


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files in a folder: the columns of ``RECORD``, ``head`` and ``payload``.

    A file is read by one task, which holds its compressed content and a few records at a time.
    """
    schema = f"{RECORD}, head string, payload binary"
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (content for batch in batches for content in batch["content"]):
            rows, size = [], 0
            for row in records_in(content):
                rows.append(row)
                size += len(row[-1])
                if size > PORTION:
                    yield pd.DataFrame(rows, columns=names, dtype=object)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``main``, ``requests`` and ``metadata``.

    ``main`` is the response, revisit or resource record, the others are arrays of
    records; all hold the columns of ``records``, of which ``record_id``, ``type`` and
    ``concurrent_to`` are needed. Links count in both directions, and through one
    record in between (metadata of a request). A record that leads to no response
    makes a capture of its own with a null ``main``, so none is lost. Records without
    an id, of other types, or with a null type are left out.
    """
    record = F.struct(*records.columns)
    known = records.where("record_id IS NOT NULL")
    main = known.where(F.col("type").isin(*MAIN_TYPES)).select(F.col("record_id").alias("capture_id"), record.alias("main"))
    others = known.where(F.col("type").isin("request", "metadata"))
    named = known.select("record_id", F.col("type").isin(*MAIN_TYPES).alias("is_main"), F.explode("concurrent_to").alias("other_id"))
    links = named.select("record_id", "other_id").union(named.select("other_id", "record_id")).distinct()
    mains = main.select("capture_id")
    direct = links.join(mains, links.other_id == mains.capture_id).groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    through = links.join(direct.withColumnRenamed("record_id", "between"), F.col("other_id") == F.col("between"))
    through = through.groupBy("record_id").agg(F.min("capture_id").alias("far_id"))
    placed = others.join(direct, "record_id", "left").join(through, "record_id", "left")
    placed = placed.select(F.coalesce("capture_id", "far_id", "record_id").alias("capture_id"), record.alias("record"))
    kinds = [F.collect_list(F.when(F.col("record.type") == kind, F.col("record"))).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))]
    return main.join(placed.groupBy("capture_id").agg(*kinds), "capture_id", "full")


def with_full_payload(captures: DataFrame) -> DataFrame:
    """``captures`` with ``payload_bytes`` and ``payload_digest`` of the full payload.

    ``main`` needs ``bytes`` and ``measured`` (size and digest of its own payload). A
    revisit has no payload of its own: its figures are those of the response that it
    names, where the archives hold that. Records that share a name count as one.
    """
    full = captures.where("main.type = 'response'").groupBy(F.col("main.record_id").alias("full_id")).agg(
        F.min(F.struct("main.bytes", "main.measured")).alias("full")
    )
    named = captures.join(full, F.when(F.col("main.type") == "revisit", F.col("main.refers_to")) == F.col("full_id"), "left")
    return named.select(
        *captures.columns, F.coalesce("full.bytes", "main.bytes").alias("payload_bytes"), F.coalesce("full.measured", "main.measured").alias("payload_digest")
    )
