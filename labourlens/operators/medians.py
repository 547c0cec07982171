"""Exact and approximate medians.

Medians are the interpolated 50th percentile (1, 2, 3, 4 gives 2.5), computed
with Spark's exact ``percentile`` aggregate. It aggregates partially in every map
task into a value -> count map, so a group's memory is bounded by its number of
distinct values, not its rows; salaries repeat heavily, which keeps it small.

``histogram_values`` takes pre-aggregated (value, count) histograms and locates
ranks such as the middle with running counts in windows (which spill), first over coarse
value bins and then only within the bins that hold them, so a dominant
group is never ranked whole in one task. It is also the building block of the complement
median in the skill premium: the median of all postings *without* a skill comes
from the histogram of all salaries minus the histogram of the skill's salaries, so
no skills x postings product is formed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Accuracy of approximate percentiles: rank error at most 1/accuracy of the group size.
APPROX_ACCURACY = 10000


def median(value: Column) -> Column:
    """Exact interpolated median of the non-null values; null when there are none."""
    return F.percentile(value.cast("double"), F.lit(0.5))


def approx_median(value: Column, accuracy: int = APPROX_ACCURACY) -> Column:
    """Approximate median: an actual value whose rank is within n/accuracy of the middle."""
    return F.percentile_approx(value.cast("double"), F.lit(0.5), F.lit(accuracy)).cast("double")


# Coarse value bins per doubling of |value|; bins only order and split the work, never the result.
_BINS_PER_DOUBLING = 16


def _value_bin(v: Column) -> Column:
    """A coarse bin number that never decreases as ``v`` grows (log scale, sign kept)."""
    magnitude = F.floor(F.log2(F.lit(1.0) + F.abs(v)) * _BINS_PER_DOUBLING)
    finite = F.signum(v) * magnitude
    return F.when(F.abs(v) == F.lit(float("inf")), F.signum(v) * F.lit(1_000_000)).otherwise(finite).cast("bigint")


def histogram_values(hist: DataFrame, keys: Sequence[str], low: Callable[[Column], Column], high: Callable[[Column], Column],
                     value: str = "v", count: str = "n") -> DataFrame:
    """The values at two ranks of each group, from a histogram of (keys..., value, count > 0) rows.

    ``low`` and ``high`` turn a group's number of values into ranks, 0 for the smallest
    value. Returns the keys, ``_lo``, ``_hi`` and ``_n``; groups whose ranks are null are
    left out.

    The histogram is already partially aggregated, so a group with billions of rows
    contributes only its distinct values. The ranks are found in two levels so that no
    single task has to rank a dominant group's values:

    1. counts per (group, coarse value bin) are small; a running count over the bins
       finds the one or two bins that hold the ranks, and where they start;
    2. only values in those bins are ranked, by a running count partitioned by group
       and bin, offset by the bin's start.
    """
    keys = list(keys)
    binned = hist.select(*keys, value, count, _value_bin(F.col(value)).alias("_bin"))
    per_bin = binned.groupBy(*keys, "_bin").agg(F.sum(count).alias("_bin_n"))
    bins_ordered = Window.partitionBy(*keys).orderBy("_bin")
    bins = per_bin.select(
        *keys, "_bin", "_bin_n",
        F.sum("_bin_n").over(bins_ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_bin_through"),
        F.sum("_bin_n").over(bins_ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    ).withColumns({"_low": low(F.col("_n")), "_high": high(F.col("_n"))})
    bin_start = F.col("_bin_through") - F.col("_bin_n")

    def holds(rank):
        return (bin_start <= F.col(rank)) & (F.col(rank) < F.col("_bin_through"))

    targets = bins.filter(holds("_low") | holds("_high")).select(*keys, "_bin", bin_start.alias("_offset"), "_n", "_low", "_high")
    candidates = binned.join(targets, keys + ["_bin"], "inner")
    in_bin = Window.partitionBy(*keys, "_bin").orderBy(value)
    through = F.col("_offset") + F.sum(count).over(in_bin.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = candidates.select(*keys, value, count, through.alias("_through"), "_n", "_low", "_high")

    def at(rank):
        return F.max(F.when((F.col("_through") - F.col(count) <= F.col(rank)) & (F.col(rank) < F.col("_through")), F.col(value)))

    return ranked.groupBy(*keys).agg(at("_low").alias("_lo"), at("_high").alias("_hi"), F.first("_n").alias("_n"))


def histogram_medians(hist: DataFrame, keys: Sequence[str], value: str = "v", count: str = "n",
                      out: str = "median", total_out: str | None = None) -> DataFrame:
    """Exact interpolated medians from a histogram of (keys..., value, count > 0) rows.

    With n values, the median is ``v[lo] + (v[hi] - v[lo]) * ((n - 1) / 2 - lo)`` for
    ``lo = floor((n - 1) / 2)`` and ``hi = ceil((n - 1) / 2)``, the same interpolation
    as ``percentile``. With ``total_out`` the group's value count is returned too.
    """
    picked = histogram_values(hist, keys, lambda n: F.floor((n - 1) / 2), lambda n: F.ceil((n - 1) / 2), value, count)
    fraction = (F.col("_n") - 1) / F.lit(2.0) - F.floor((F.col("_n") - 1) / 2)
    median_col = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * fraction
    extra = [F.col("_n").cast("bigint").alias(total_out)] if total_out else []
    return picked.select(*keys, median_col.cast("double").alias(out), *extra)


def value_histogram(df: DataFrame, keys: Sequence[str], value: Column, count: str = "n") -> DataFrame:
    """(keys..., v, n): rows per distinct non-null value, partially aggregated before the shuffle."""
    keys = list(keys)
    return (
        df.select(*keys, value.cast("double").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias(count))
    )


def cohort_medians(df: DataFrame, keys: Sequence[str], value: Column, cohorts: dict[str, Column]) -> DataFrame:
    """Exact medians of ``value`` per group for several row filters, one column per cohort.

    Each row is counted once per cohort it belongs to (at most ``len(cohorts)`` rows),
    the per-(group, cohort, value) histogram is aggregated map-side, and medians come
    from ``histogram_medians``. Groups whose cohort has no value get null.
    """
    keys = list(keys)
    names = list(cohorts)
    labels = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in cohorts.items()]))
    rows = df.select(*keys, value.cast("double").alias("v"), F.explode(labels).alias("_cohort"))
    hist = rows.filter(F.col("v").isNotNull()).groupBy(*keys, "_cohort", "v").agg(F.count(F.lit(1)).alias("n"))
    meds = histogram_medians(hist, keys + ["_cohort"])
    return meds.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_cohort") == n, F.col("median"))).alias(n) for n in names]
    )
