"""Rollups of the report lines: by SKU label, by project and overall.

All three read the report lines (the comparison without zero-cost pairs) and
add the baseline with a missing one counted as zero. Their percent change uses
the total rule (NULL unless the baseline is positive, halves to even), which
differs from the line rule on purpose: +12.5% prints 13% on a line and 12% in a
total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import MONEY_SUM_TYPE
from costlens.functions.columns import as_double, baseline_or_zero, null_safe_on, rollup_delta_pct


def day_spine(spark: SparkSession, first_day: dt.date, last_day: dt.date, name: str = "report_date") -> DataFrame:
    """One row per calendar day in [first_day, last_day]."""
    n = (last_day - first_day).days + 1
    return spark.range(0, max(n, 0)).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(name))


def run_date_spine(spark: SparkSession, first_run: dt.date, last_run: dt.date, lag_days: int = 2) -> DataFrame:
    """Report days of every run date in [first_run, last_run]."""
    return day_spine(
        spark, first_run - dt.timedelta(days=lag_days), last_run - dt.timedelta(days=lag_days)
    )


def _first_line_key() -> F.Column:
    # Position of a line in comparison order (project ascending with NULL first,
    # cost descending, SKU ascending with NULL first); the smallest wins ties.
    return F.min(
        F.struct(
            F.col("project_id").isNotNull().alias("p_set"),
            F.col("project_id").alias("p"),
            (-F.col("cost").cast(MONEY_SUM_TYPE)).alias("neg_cost"),
            F.col("sku").isNotNull().alias("s_set"),
            F.col("sku").alias("s"),
        )
    )


def _totals() -> list[F.Column]:
    return [
        F.sum(F.col("cost").cast(MONEY_SUM_TYPE)).alias("cost"),
        F.sum(baseline_or_zero(F.col("baseline_cost").cast(MONEY_SUM_TYPE))).alias("baseline_cost"),
    ]


def _with_delta(df: DataFrame) -> DataFrame:
    return df.withColumn("delta_pct", rollup_delta_pct("cost", "baseline_cost"))


def sku_rollup_exact(lines: DataFrame) -> DataFrame:
    """Per report day and SKU label: totals across all projects, plus the label's first line."""
    return _with_delta(
        lines.groupBy("report_date", "sku_label").agg(*_totals(), _first_line_key().alias("first_seen"))
    )


def project_rollup_exact(lines: DataFrame) -> DataFrame:
    """Per report day and project (NULL one group): totals over its report lines."""
    return _with_delta(lines.groupBy("report_date", "project_id").agg(*_totals()))


def overall_total_exact(lines: DataFrame, report_days: DataFrame) -> DataFrame:
    """Per requested report day: overall totals, zero when the day has no lines.

    Driven from ``report_days`` because a grouped aggregate yields no row for a
    day without lines.
    """
    sums = lines.groupBy("report_date").agg(*_totals())
    joined = report_days.select("report_date").join(sums, "report_date", "left")
    return _with_delta(
        joined.select(
            "report_date",
            F.coalesce("cost", F.lit(0).cast(MONEY_SUM_TYPE)).alias("cost"),
            F.coalesce("baseline_cost", F.lit(0).cast(MONEY_SUM_TYPE)).alias("baseline_cost"),
        )
    )


def project_cost_share(lines: DataFrame) -> DataFrame:
    """Per report day and project: its part of the day's reported cost and of the reported change.

    ``change`` is the project's cost minus its baseline (a missing baseline
    counting as zero, as in every total). ``cost_share`` and ``change_share``
    divide by the day's overall cost and overall change over the same report
    lines, so each day's shares add up to one; a share is NULL when the day's
    total it divides by is zero. A project whose change has the opposite sign of
    the day's change gets a negative change share: it offsets the overall move.

    The day totals are a window over the per-project rollup, which holds one
    row per project and day, so no partition grows with the billing lines.
    """
    by_project = lines.groupBy("report_date", "project_id").agg(*_totals())
    by_project = by_project.withColumn("change", F.col("cost") - F.col("baseline_cost"))
    day = Window.partitionBy("report_date")
    day_cost = as_double(F.sum("cost").over(day))
    day_change = as_double(F.sum("change").over(day))
    return by_project.select(
        "report_date",
        "project_id",
        as_double("cost").alias("cost"),
        as_double("baseline_cost").alias("baseline_cost"),
        as_double("change").alias("change"),
        F.when(day_cost != 0, as_double("cost") / day_cost).alias("cost_share"),
        F.when(day_change != 0, as_double("change") / day_change).alias("change_share"),
    )


def rollup_levels_exact(lines: DataFrame, report_days: DataFrame) -> DataFrame:
    """The three rollups in one aggregation pass, as (report_date, level, name) rows.

    ``groupingSets`` computes the SKU, project and day totals from one shuffle;
    ``grouping_id`` tells the levels apart, since a real project can be NULL.
    """
    sets = lines.groupingSets(
        [["report_date", "sku_label"], ["report_date", "project_id"], ["report_date"]],
        "report_date",
        "sku_label",
        "project_id",
    ).agg(*_totals(), F.grouping_id().alias("gid"))
    # grouping_id bits follow (report_date, sku_label, project_id): 1 = project
    # rolled up, 2 = label rolled up, 3 = both.
    by_level = sets.select(
        "report_date",
        F.when(F.col("gid") == 1, F.lit("sku")).when(F.col("gid") == 2, F.lit("project")).alias("level"),
        F.when(F.col("gid") == 1, F.col("sku_label")).otherwise(F.col("project_id")).alias("name"),
        "cost",
        "baseline_cost",
    ).where(F.col("level").isNotNull())
    overall = overall_total_exact(lines, report_days).select(
        "report_date", F.lit("overall").alias("level"), F.lit(None).cast("string").alias("name"),
        "cost", "baseline_cost",
    )
    return _with_delta(by_level.unionByName(overall))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where a NULL key matches a NULL key, keeping one copy of each key.

    For right and full joins the key is taken from whichever side has the row.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        # A right-only row has NULL left keys; a real NULL key is NULL on both sides.
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], joined[f"_r_{k}"]))
    return joined.drop(*[f"_r_{k}" for k in keys])


__all__ = [
    "day_spine",
    "run_date_spine",
    "sku_rollup_exact",
    "project_rollup_exact",
    "overall_total_exact",
    "project_cost_share",
    "rollup_levels_exact",
    "join_null_safe",
    "null_safe_on",
]
