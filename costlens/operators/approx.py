"""Fast approximate overviews of long billing histories.

Each estimate is a mergeable sketch built by Spark's partial aggregation, so a
hot project or day is summarised on every executor before the shuffle and the
shuffled state has a fixed size per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import as_double, money, sku_label, usage_date


def approx_distinct_skus_per_project(items: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per usage day and project, an estimate of the number of distinct SKU texts.

    Uses an HLL sketch (``hll_sketch_agg``). With ``lg_config_k`` 12 the relative
    standard error is about 1.6%, and the sketch counts small sets exactly
    because it keeps individual hashed entries until it grows past them. A
    character is put before each text, as sketches skip empty strings.
    """
    return (
        items.withColumn("usage_date", usage_date("usage_start_time"))
        .where(F.col("usage_date").isNotNull())
        .groupBy("usage_date", "project_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "sku"), lg_config_k)).cast("long").alias("skus_estimate"))
    )


def approx_cost_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per usage day and project, approximate median and 95th percentile of line cost.

    ``percentile_approx`` returns values of the group whose rank is within
    ``1/accuracy`` of the group size from the exact rank.
    """
    return (
        items.withColumn("usage_date", usage_date("usage_start_time"))
        .where(F.col("usage_date").isNotNull() & F.col("cost").isNotNull())
        .groupBy("usage_date", "project_id")
        .agg(
            F.count("cost").alias("lines"),
            F.percentile_approx("cost", [0.5, 0.95], accuracy).alias("_q"),
        )
        .select("usage_date", "project_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_top_skus(items: DataFrame, k: int = 30) -> DataFrame:
    """The k SKU labels with the greatest total cost over the whole history.

    Label totals are exact sums with partial aggregation (the number of labels
    is small next to the number of lines); the top k is taken with a bounded
    sort (``TakeOrderedAndProject``), so the result meets any error bound.
    """
    totals = items.groupBy(sku_label("sku").alias("sku_label")).agg(F.sum(money("cost")).alias("cost"))
    top = totals.where(F.col("cost").isNotNull()).orderBy(F.col("cost").desc(), F.col("sku_label")).limit(k)
    w = Window.orderBy(F.col("cost").desc(), F.col("sku_label"))
    return top.select(
        F.row_number().over(w).cast("long").alias("rank"), "sku_label", as_double("cost").alias("cost_estimate")
    )


def sampled_daily_total(items: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Per usage day, total cost estimated from a Bernoulli row sample, with its standard error.

    Each row is kept independently with probability ``f``. The estimate is the
    kept sum divided by ``f`` (Horvitz-Thompson). Its variance is
    ``(1 - f) / f^2`` times the sum of squared costs of the day's rows in the
    sample. Line costs are heavy-tailed (a few lines carry much of a day's
    spend), so on a day whose sample misses them that per-day estimate is far
    too small. The standard error therefore takes the larger of the per-day
    estimate and one that uses the mean squared cost pooled over the whole
    sample (the same export serves every day), which keeps the stated
    three-standard-error interval honest on small samples.
    """
    f = float(fraction)
    if not 0.0 < f <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    kept = items.sample(withReplacement=False, fraction=f, seed=seed)
    cost = F.coalesce(F.col("cost"), F.lit(0.0))
    per_day = (
        kept.withColumn("usage_date", usage_date("usage_start_time"))
        .where(F.col("usage_date").isNotNull())
        .groupBy("usage_date")
        .agg(
            F.count(F.lit(1)).alias("sampled_rows"),
            F.sum(cost).alias("_sum"),
            F.sum(cost * cost).alias("_sum_sq"),
        )
    )
    # One row per day, so the pooled moment is taken over a table bounded by the calendar.
    everything = Window.partitionBy()
    pooled = F.sum("_sum_sq").over(everything) / F.sum("sampled_rows").over(everything)
    scale = (1.0 - f) / (f * f)
    per_day_var = F.col("_sum_sq") * scale
    pooled_var = F.col("sampled_rows") * pooled * scale
    return per_day.select(
        "usage_date",
        "sampled_rows",
        (F.col("_sum") / f).alias("total_estimate"),
        F.sqrt(F.greatest(per_day_var, pooled_var)).alias("std_error"),
    )
