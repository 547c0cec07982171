"""Intermediate tables of the operators: written once to shared storage, read by later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labourlens.session import work_dir


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)
