"""Exact medians: the histogram-rank method equals Spark's percentile and a brute-force median."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from labourlens.operators.medians import histogram_medians, median, value_histogram


def test_histogram_medians_match_percentile_and_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 3), ("d", 1000), ("e", 0)]:
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(1, 50) * 1000, rng.random() * 1e5, 42.0]))))
    rows += [("f", None), ("f", None), ("g", 1.0), ("g", 2.0), ("g", 3.0), ("g", 4.0), ("g", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    hist = histogram_medians(value_histogram(df, ["g"], F.col("x")), ["g"])
    got = {r["g"]: r["median"] for r in hist.collect()}
    builtin = {r["g"]: r["m"] for r in df.groupBy("g").agg(median(F.col("x")).alias("m")).collect()}
    for g, m in builtin.items():
        values = [x for k, x in rows if k == g and x is not None]
        if not values:
            assert m is None and g not in got
            continue
        assert got[g] == m
        assert abs(m - statistics.median(values)) <= 1e-9 * max(1.0, abs(m))
    assert got["g"] == 2.5


def test_histogram_medians_across_bins_and_signs(spark):
    rng = random.Random(11)
    rows = []
    groups = {
        "two_values_far_apart": [1.0, 1e6],
        "signs": [-5.0, -0.5, 0.0, 0.0, 0.25, 3.0],
        "even_split_bins": [float(x) for x in range(1, 65)],
        "many": [rng.uniform(-1e5, 1e6) for _ in range(3000)],
        "repeats": [42.0] * 7 + [43.0] * 6,
        "single": [-7.5],
    }
    for g, values in groups.items():
        rows += [(g, v) for v in values]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: (r["median"], r["n"]) for r in histogram_medians(
        value_histogram(df, ["g"], F.col("x")), ["g"], total_out="n").collect()}
    builtin = {r["g"]: r["m"] for r in df.groupBy("g").agg(median(F.col("x")).alias("m")).collect()}
    for g, values in groups.items():
        assert got[g][1] == len(values)
        assert got[g][0] == builtin[g], g
        assert abs(got[g][0] - statistics.median(values)) <= 1e-9 * max(1.0, abs(got[g][0])), g
