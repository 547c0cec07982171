"""Mixing sources to target weights by apportioning equal blocks of words.

1. Each source gets a target: its weight's share of all words, at most ``most`` times
   its own size, with the excess shared out again by weight.
2. Blocks of equal length are given to sources one by one, each to the highest quotient
   target / (2 * blocks so far + 1) (Sainte-Lague), so quotas are whole numbers.
3. A source is cut into shards of bounded size, each with its whole-number part of the quota.
4. In a shard, documents lie in seeded random order. Whole passes over the shard take
   every document alike; a run of blocks from a seeded start takes the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.llm.tables import stored

#: Words of one block.
BLOCK = 8
#: Words of one shard, about.
SHARD = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """How many words the mix takes from every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources in code point order,
    null last, get the ``weights`` in turn. The mix has as many words as all documents.

    Returns a row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``taken`` (repeats counted, at most ``most`` times
    the size). The same table and seed give the same result; equal rows may swap
    their ``taken``. Documents without words take part with 0.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = _quotas(_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    placed = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    place = F.xxhash64("doc_id", F.lit(seed))
    shards = F.greatest(F.ceil(F.col("source_size") / SHARD), F.lit(1)).cast("long")
    placed = placed.withColumn("place", place).withColumn("shard", F.pmod(F.xxhash64("place", "size"), shards))
    shard = Window.partitionBy("source", "shard")
    line = shard.orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("end", F.sum("size").over(line)).withColumn("words", F.sum("size").over(shard))
    # The shard's blocks, the passes over all of them, and the words of the run that is taken once more.
    placed = placed.withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("words") / BLOCK))).withColumn(
        "quota", F.least(F.round(F.col("quota") * BLOCK * F.col("blocks") / F.greatest("source_size", F.lit(1))), most * F.col("blocks"))
    )
    passes = F.floor(F.col("quota") / F.col("blocks"))
    run = F.floor((F.col("quota") - passes * F.col("blocks")) * F.col("words") / F.col("blocks"))
    first = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.greatest("words", F.lit(1)))
    placed = placed.withColumn("run", run).withColumn("first", first).withColumn("start", F.col("end") - F.col("size"))

    def overlap(shift: Column) -> Column:
        return F.greatest(F.lit(0), F.least("end", F.col("first") + F.col("run") - shift) - F.greatest("start", F.col("first") - shift))

    # The run goes on at the shard's beginning when it passes its end.
    taken = passes * F.col("size") + overlap(F.lit(0)) + overlap(F.col("words"))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes words from, with ``taken``: how many, repeats counted."""
    mix = mix_sources(docs).where("taken > 0").select(F.col("doc_id").alias("mixed_id"), "taken").groupBy("mixed_id").agg(F.max("taken").alias("taken"))
    return docs.drop("taken").join(mix, F.col("doc_id") == F.col("mixed_id")).drop("mixed_id")


def _targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Adds ``target``: sources whose limit lies below their share stop there, the rest share by weight.

    Works on one row per source. In order of limit / weight, the sources that stop come first.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumn("weight", F.element_at(cycle, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * float(most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = ranked.withColumn("limit", limit).withColumn("level", level)
    # The first source that does not stop sets the level for all others.
    stops = F.col("level") * F.col("weight") >= F.col("limit")
    common = F.max(F.when(~stops, F.col("level"))).over(Window.partitionBy())
    return leveled.withColumn("common", common).select(
        "source", "rank", "source_size", F.when(stops, F.col("limit")).otherwise(F.col("common") * F.col("weight")).alias("target")
    )


def _quotas(sources: DataFrame) -> DataFrame:
    """Adds ``quota``: blocks by highest quotients target / (2 * blocks so far + 1).

    Most blocks follow from one division: with the divisor used first, no source gets
    more than it will in the end, and at most one block a source is left. Only the
    quotients that compete for these are listed and ranked.
    """
    everything = Window.partitionBy()
    total, count = F.sum("target").over(everything), F.count("*").over(everything)
    seats = F.greatest(F.round(total / BLOCK), F.lit(1))
    sure = sources.withColumn("seats", seats).withColumn("sure", F.greatest(
        F.lit(0), F.floor(F.col("target") * (F.col("seats") - count / 2) / F.greatest(total, F.lit(1)) + 0.5)
    ).cast("long")).withColumn("reach", F.ceil(F.col("target") * (F.col("seats") + count / 2 + 1) / F.greatest(total, F.lit(1)) + 0.5).cast("long"))
    left = sure.withColumn("left", F.col("seats") - F.sum("sure").over(everything))
    rivals = left.withColumn("nth", F.explode(F.expr("sequence(sure, greatest(sure, reach))")))
    ranked = rivals.withColumn("turn", F.row_number().over(Window.orderBy((F.col("target") / (2 * F.col("nth") + 1)).desc(), "rank")))
    return ranked.groupBy("source", "source_size", "target", "sure").agg(
        F.sum(F.when(F.col("turn") <= F.col("left"), 1).otherwise(0)).alias("more")
    ).select("source", "source_size", "target", (F.col("sure") + F.col("more")).alias("quota"))
