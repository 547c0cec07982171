"""Several tables published as one release, so that readers always meet tables that belong together.

Each release has a folder of its own, and a last small write names it as the current one.
A run that stops before that leaves the earlier release in place, and whoever reads one
can finish after the next has appeared.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RELEASES = "number long, folder string"


def publish_release(tables: dict[str, DataFrame], root: str) -> str:
    """Write all ``tables`` (name to rows, empty ones too) and make them the current release; returns its folder."""
    base = root.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    folder = f"{base}/releases/{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")
    number = (_latest(spark, base) or (0, ""))[0] + 1
    spark.createDataFrame([(number, folder)], _RELEASES).coalesce(1).write.mode("append").parquet(f"{base}/published")
    return folder


def current_release(spark: SparkSession, root: str) -> str:
    """The folder of the current release. Tables read from one folder belong together."""
    latest = _latest(spark, root.rstrip("/"))
    if latest is None:
        raise FileNotFoundError(f"No release has been published under {root}.")
    return latest[1]


def read_release(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named tables of the current release."""
    folder = current_release(spark, root)
    return [spark.read.parquet(f"{folder}/{name}") for name in names]


def _latest(spark: SparkSession, base: str) -> tuple[int, str] | None:
    try:
        row = spark.read.schema(_RELEASES).parquet(f"{base}/published").agg(F.max(F.struct("number", "folder")).alias("last")).first()
    except AnalysisException:  # nothing published yet
        return None
    return tuple(row["last"]) if row["last"] else None
