"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a target size and from it a rate, target over size. A document
is taken floor(rate) times, and once more if a hash of its id falls below the
remaining fraction, so a source comes close to its target, each document decides
alone, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.common import broadcast_if_small, words, written

MOST_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3) -> DataFrame:
    """A target for each source, which together share out the size of all sources.

    ``sizes`` has one row a source: ``source`` and ``source_size``. Weights are
    given out in code point order of the source, null last, and repeat. A
    target is weight times a common level, but at most ``most_repeats`` times
    the source's size; what that leaves over raises the level for the others.
    Sources are filled in order of the level at which they reach their limit,
    so one pass finds the common level. Adds ``weight``, ``target``, ``rate``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[(place % len(weights)).cast("int")])
    full_at = (most_repeats * F.col("source_size") / F.col("weight")).alias("full_at")
    given = given.select("*", full_at, (F.col("source_size") * F.lit(float(most_repeats))).alias("most"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = given.withColumn("level", (total - filled) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    target = F.least("most", F.col("weight") * F.coalesce(level, F.lit(float("inf"))))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    return levels.withColumn("target", target).select("source", "source_size", "weight", "target", rate.alias("rate"))


def copies(rate: Column, key: Column, seed: int) -> Column:
    """How often a document is taken at ``rate``: its whole part, and a draw by hash for the rest."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3) -> DataFrame:
    """``docs`` with ``size`` (words), its source's ``source_size`` and ``target``, and ``copies`` to take.

    A null text has size 0, and null is a source of its own. Sources without a
    word keep their documents once. Rows that repeat a ``doc_id`` draw alike.
    Columns of those four names are replaced.
    """
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", F.size(words(F.col("text"))).cast("long"))
    sizes = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    goals = written(source_targets(sizes, weights, most_repeats), "source-targets").withColumnRenamed("source", "_of_source")
    goals = broadcast_if_small(goals.drop("weight").withColumnRenamed("rate", "_source_rate"), MOST_BROADCAST_SOURCES)
    planned = sized.join(goals, F.col("source").eqNullSafe(F.col("_of_source")))
    return planned.withColumn("copies", copies(F.col("_source_rate"), F.col("doc_id"), seed)).drop("_of_source", "_source_rate")


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mixing_plan`` takes it, in its own columns."""
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row"))
    planned = mixing_plan(rows, seed, weights, most_repeats)
    taken = planned.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("_row.*")
