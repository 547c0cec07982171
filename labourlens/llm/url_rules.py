"""Allow and block rules for URLs, applied by one sorted sweep over hosts.

A host is keyed by its labels in reverse (``com.example.www.``), which turns "this
host and all its subdomains" into an interval of keys. Intervals of two rule hosts
are nested or apart, so a sweep in key order needs only a stack: a rule host's start
pushes its rules, its end pops them. The stack that holds from each start or end on
is worked out beforehand from the rules; the sweep hands it to the URLs that follow.

The URLs are dealt evenly to slices, each sorted and swept with its own copy of the
starts and ends. A host with a large share of all URLs therefore stays spread out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def host_of(url: Column) -> Column:
    """The host, with its port if it has one: after the first ``://``, A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every page's host and path, the rule that decides on it and the verdict.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``host``, ``path`` and
    ``verdict``. A rule fits its host and all subdomains if the URL's path starts with
    the rule's. Of several, the longest (host and path together) wins, then the one
    with the longer host; of contradicting rules that are otherwise equal, the greater verdict.
    Without a fitting rule, ``rule`` is null and the verdict is ``default``. Null URLs
    and those without ``://`` have an empty host and path. Rules with a null are ignored.
    One row is returned per input row, repeated rows included.
    """
    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = _stacks(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    urls = pages.select(
        (F.monotonically_increasing_id() % slices).cast("int").alias("slice"),
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
    ).withColumn("at", _key(_labels(F.col("host"))))
    swept = urls.withColumn("is_url", F.lit(1)).unionByName(turns.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    order = Window.partitionBy("slice").orderBy("at", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = swept.withColumn("active", F.last("stack", ignorenulls=True).over(order)).where("is_url = 1")
    winner = F.array_max(F.filter("active", lambda rule: F.col("path").startswith(rule["path"])))
    return active.withColumn("winner", winner).select(
        "page_id", "host", "path", F.col("winner.rule").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _stacks(rules: DataFrame) -> DataFrame:
    """Where the set of active rules changes along the keys (``at``) and what it is from there on (``stack``)."""
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"), "path", "verdict",
    )
    clean = rules.select("host", "path", "verdict").dropna().distinct()
    hosts = clean.groupBy("host").agg(F.collect_list(rule).alias("own"))
    labels = _labels(F.col("host"))
    parents = hosts.select(_key(labels).alias("key"), F.posexplode(labels), labels.alias("labels"))
    parents = parents.select("key", _key(F.expr("slice(labels, 1, pos + 1)")).alias("above"))
    owned = hosts.select(_key(labels).alias("above"), "own")
    nested = parents.join(owned, "above").groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("opened"),
        F.flatten(F.collect_list(F.when(F.col("above") != F.col("key"), F.col("own")))).alias("closed"),
    )
    # "/" follows "." and is in no host, so it ends the interval of keys that start with this one.
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return nested.select(F.col("key").alias("at"), F.col("opened").alias("stack")).union(nested.select(end, "closed"))
