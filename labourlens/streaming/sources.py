"""Streaming sources of landed page files.

Production lands one ``*.json`` file per request in a folder; tests and replays
land batches of the landed-files table as Parquet. Both give a stream with the
columns ``file_name``, ``content``, ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_FILES_SCHEMA = "file_name string, content string, landed_at timestamp"


def json_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder of ``*.json`` files, one row per file (whole text)."""
    reader = spark.readStream.option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def parquet_batches_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder into which batches of the landed-files table are written as Parquet."""
    reader = spark.readStream.schema(PAGE_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
