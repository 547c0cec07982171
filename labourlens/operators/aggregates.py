"""Grouped counts, filtered counts, shares and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourlens.functions.numeric import pct


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; a null condition does not count."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def share_within_group(counts: DataFrame, group: Sequence[str], count_col: str, out: str) -> DataFrame:
    """Each row's count as ``pct`` of the sum of counts in its group (whole-group window, after aggregation)."""
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return counts.withColumn(out, pct(F.col(count_col), total))


def top_k(counts: DataFrame, value: str, count_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest count, ties broken by ``value`` ascending (code point)."""
    return counts.orderBy(F.col(count_col).desc(), F.col(value).asc()).limit(k)


def top_k_per_group(counts: DataFrame, group: Sequence[str], value: str, count_col: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by count descending, then ``value``; ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(value).asc())
    ranked = counts.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col(rank_col) <= k)
