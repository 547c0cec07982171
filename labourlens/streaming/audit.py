"""The page audit as a stream.

Each landed file row is reduced to a narrow summary (name parts, result count,
hit estimate). A streaming ``dropDuplicates`` on the file name keeps one row per
file even when copies arrive in different micro-batches (its state is one name
per file), and a streaming aggregation keeps the per-(country, phrase) figures.
The full result is rewritten to a Parquet folder after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.config import DEFAULT_PAGE_SIZE
from labourlens.sources import json_fields as J
from labourlens.sources.landing import parse_pages, page_results


def page_audit_stream(files: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Streaming per-(country, phrase) audit over a stream of landed file rows."""
    stats = parse_pages(files).filter(F.col("name_ok") & F.col("valid_json")).select(
        "file_name", "country", "search_query", "page",
        F.coalesce(F.array_size(page_results(F.col("doc"))), F.lit(0)).cast("bigint").alias("n_results"),
        J.as_bigint(F.col("doc.count")).alias("count_estimate"),
    )
    once = stats.dropDuplicates(["file_name"])
    return once.groupBy("country", "search_query").agg(
        F.count(F.lit(1)).alias("files_landed"),
        F.sum("n_results").cast("bigint").alias("records"),
        F.max("count_estimate").alias("count_estimate"),
        F.min(F.when(F.col("n_results") < page_size, F.col("page"))).alias("first_short_page"),
    )


def start_page_audit(files: DataFrame, output: str, checkpoint: str, page_size: int = DEFAULT_PAGE_SIZE,
                     available_now: bool = True, state_partitions: int | None = None):
    """Start the audit stream; after every micro-batch ``output`` holds the current audit."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (
        page_audit_stream(files, page_size).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    from labourlens.streaming.upserts import start_with_state_partitions

    return start_with_state_partitions(writer, files.sparkSession, state_partitions)
