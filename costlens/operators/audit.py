"""Audits of the billing export and of what the report leaves out.

The report's numbers follow fixed rules that hide some spend: pairs billed only
on the baseline day, pairs netting to zero, the unmatched NULL project, merged
SKU labels, SKU ids split by drifting descriptions, repeated export slices and
rows that land after the scheduled run. These jobs measure each effect so that
a reader can tell a real change in spend from an artefact of the export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.config import DEFAULT_LAG_DAYS, LABEL_WIDTH, MONEY_SUM_TYPE, RUN_HOUR_UTC
from costlens.functions.columns import as_double, day_start, money, rollup_delta_pct, usage_date
from costlens.operators.compare import (
    comparison_from_pairs,
    pair_sums,
    report_lines_exact,
    to_output,
    usage_window,
    with_usage_date,
)
from costlens.operators.rollup import day_spine, overall_total_exact
from costlens.sources.billing import utc_instant
from costlens.sources.tables import materialize


def _raw_usage_date(billing: DataFrame) -> F.Column:
    return usage_date(utc_instant(billing, "usage_start_time"))


def _late_cutoff(day_col: str, lag_days: int = DEFAULT_LAG_DAYS) -> F.Column:
    return day_start(day_col, lag_days * 24 + RUN_HOUR_UTC)


def sku_label_collisions(billing: DataFrame, width: int = LABEL_WIDTH) -> DataFrame:
    """Distinct SKU texts whose first ``width`` code points they share with another text."""
    per_sku = (
        billing.where(F.col("sku.description").isNotNull())
        .groupBy(F.col("sku.description").alias("sku"))
        .agg(F.sum(money("cost")).alias("cost"))
        .withColumn("sku_label", F.substring("sku", 1, width))
    )
    counted = per_sku.withColumn("skus_in_label", F.count(F.lit(1)).over(Window.partitionBy("sku_label")))
    return counted.where(F.col("skus_in_label") >= 2).select(
        "sku_label", "sku", F.col("skus_in_label").cast("long"), as_double("cost").alias("cost")
    )


def sku_description_drift(billing: DataFrame, catalog: DataFrame) -> DataFrame:
    """SKU ids exported under two or more description texts, beside the catalog's text."""
    pairs = (
        billing.where(F.col("sku.id").isNotNull() & F.col("sku.description").isNotNull())
        .groupBy(F.col("sku.id").alias("sku_id"), F.col("sku.description").alias("description"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("usage_start_time").alias("first_seen"),
            F.max("usage_start_time").alias("last_seen"),
        )
    )
    drifting = pairs.withColumn("_texts", F.count(F.lit(1)).over(Window.partitionBy("sku_id"))).where(
        F.col("_texts") >= 2
    )
    cat = catalog.select("sku_id", F.col("sku_description").alias("catalog_description"))
    return drifting.join(cat, "sku_id", "left").select(
        "sku_id",
        "description",
        F.col("rows").cast("long"),
        "first_seen",
        "last_seen",
        "catalog_description",
        F.when(F.col("catalog_description").isNotNull(), F.col("description") == F.col("catalog_description")).alias(
            "matches_catalog"
        ),
    )


def uncatalogued_skus(billing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Spend per usage day on SKU ids the price list lacks (or has retired).

    Billing rows are aggregated per day and id before meeting the catalog, so
    the join sees one row per id and day.
    """
    per_day = (
        billing.withColumn("usage_date", _raw_usage_date(billing))
        .where(F.col("usage_date").isNotNull())
        .groupBy("usage_date", F.col("sku.id").alias("sku_id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(money("cost")).alias("cost"))
    )
    cat = catalog.select("sku_id", F.col("retired"), F.lit(True).alias("_listed"))
    joined = per_day.join(cat, "sku_id", "left")
    status = F.when(F.col("sku_id").isNull() | F.col("_listed").isNull(), F.lit("missing")).when(
        F.col("retired"), F.lit("retired")
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("usage_date", "sku_id", "status", F.col("rows").cast("long"), as_double("cost").alias("cost"))
    )


def distinct_rows_counted(billing: DataFrame) -> DataFrame:
    """Each distinct billing row (equal in every column, nested ones included) with its copy count."""
    cols = billing.columns
    return billing.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_row_impact(billing: DataFrame) -> DataFrame:
    """Per usage day and project, the cost carried by repeated copies of whole rows."""
    counted = distinct_rows_counted(billing)
    counted = counted.select(
        _raw_usage_date(counted).alias("usage_date"),
        F.col("project.id").alias("project_id"),
        money("cost").alias("cost"),
        "_copies",
    )
    # A narrow decimal: a product with a bigint would lose decimals of the cost.
    copies = F.col("_copies").cast("decimal(9,0)")
    extra = F.col("_copies") - 1
    per_group = counted.groupBy("usage_date", "project_id").agg(
        F.sum(extra).alias("extra_rows"),
        F.sum(F.when(extra > 0, F.col("cost") * (copies - 1).cast("decimal(9,0)"))).alias("extra_cost"),
        F.sum(F.col("cost") * copies).alias("cost_as_given"),
        F.sum("cost").alias("cost_distinct"),
    )
    return per_group.where(F.col("extra_rows") > 0).select(
        "usage_date",
        "project_id",
        F.col("extra_rows").cast("long"),
        as_double("extra_cost").alias("extra_cost"),
        as_double("cost_as_given").alias("cost_as_given"),
        as_double("cost_distinct").alias("cost_distinct"),
    )


def billing_quality_report(billing: DataFrame, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Per usage day, counts of the export defects that change the report."""
    counted = distinct_rows_counted(billing)
    counted = counted.withColumn("usage_date", _raw_usage_date(counted)).withColumn(
        "_export", utc_instant(counted, "export_time")
    )
    c = F.col("_copies")

    def rows_where(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, c).otherwise(0)).cast("long")

    return (
        counted.where(F.col("usage_date").isNotNull())
        .groupBy("usage_date")
        .agg(
            F.sum(c).cast("long").alias("rows"),
            rows_where(F.col("project").isNull() | F.col("project.id").isNull()).alias("null_project"),
            rows_where(F.col("sku.description").isNull()).alias("null_sku"),
            rows_where(F.col("cost").isNull()).alias("null_cost"),
            F.sum(c - 1).cast("long").alias("repeated_rows"),
            rows_where(F.col("_export") >= _late_cutoff("usage_date", lag_days)).alias("late_rows"),
            rows_where(F.col("cost") == 0).alias("zero_cost"),
        )
    )


def daily_totals(items: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """All spend per usage day in [first_day, last_day], as an exact decimal."""
    return (
        with_usage_date(usage_window(items, first_day, last_day))
        .groupBy("usage_date")
        .agg(
            F.sum(money("cost")).alias("spend"),
            F.sum(F.when(F.col("project_id").isNull(), money("cost"))).alias("null_project_cost"),
            F.count(F.when(F.col("project_id").isNull(), F.lit(1))).alias("null_project_rows"),
        )
    )


def overall_spend_change(
    items: DataFrame, first_run: dt.date, last_run: dt.date, lag_days: int = DEFAULT_LAG_DAYS
) -> DataFrame:
    """Per report day, the true change in all spend beside the overall change the report prints."""
    first_day = first_run - dt.timedelta(days=lag_days)
    last_day = last_run - dt.timedelta(days=lag_days)
    days = day_spine(items.sparkSession, first_day, last_day)
    pairs = materialize(pair_sums(items, first_day, last_day, lag_days=lag_days))
    sums = pairs.groupBy("report_date").agg(F.sum("cost").alias("spend"), F.sum("baseline_sum").alias("baseline_spend"))
    spend = days.join(sums, "report_date", "left").select(
        "report_date",
        F.coalesce("spend", F.lit(0)).alias("spend"),
        F.coalesce("baseline_spend", F.lit(0)).alias("baseline_spend"),
    )
    lines = report_lines_exact(comparison_from_pairs(pairs))
    reported = overall_total_exact(lines, days).select("report_date", F.col("delta_pct").alias("reported_delta_pct"))
    return spend.join(reported, "report_date", "left").select(
        "report_date",
        as_double("spend").alias("spend"),
        as_double("baseline_spend").alias("baseline_spend"),
        rollup_delta_pct("spend", "baseline_spend").alias("spend_delta_pct"),
        "reported_delta_pct",
    )


def cost_type_spend_change(
    items: DataFrame, first_run: dt.date, last_run: dt.date, lag_days: int = DEFAULT_LAG_DAYS
) -> DataFrame:
    """Per report day and cost type, spend beside the baseline day's, and its part of the day's change.

    The report adds regular usage, tax, adjustments and rounding corrections
    into one figure; this splits every line of the export (report lines or not)
    by ``cost_type`` so a reader can tell whether a move came from usage or
    from, say, a one-off adjustment. ``items`` must carry ``cost_type``.

    Like the comparison, each line is emitted for its own day and as the next
    day's baseline and one aggregation adds both sides, so a cost type billed
    only on the baseline day still gets a row (with zero spend). Delta uses the
    total rule; ``change_share`` divides the type's change by the day's change
    over all types, NULL when the day's spend did not move.
    """
    first_day = first_run - dt.timedelta(days=lag_days)
    last_day = last_run - dt.timedelta(days=lag_days)
    lines = with_usage_date(usage_window(items, first_day - dt.timedelta(days=1), last_day))
    fanned = lines.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "report_date", F.date_add("usage_date", F.col("shift"))
    )
    fanned = fanned.where(F.col("report_date").between(F.lit(first_day), F.lit(last_day)))
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    sums = fanned.groupBy("report_date", "cost_type").agg(
        F.coalesce(F.sum(F.when(F.col("shift") == 0, money("cost"))), zero).alias("spend"),
        F.coalesce(F.sum(F.when(F.col("shift") == 1, money("cost"))), zero).alias("baseline_spend"),
    )
    change = F.col("spend") - F.col("baseline_spend")
    day_change = as_double(F.sum(change).over(Window.partitionBy("report_date")))
    return sums.select(
        "report_date",
        "cost_type",
        as_double("spend").alias("spend"),
        as_double("baseline_spend").alias("baseline_spend"),
        as_double(change).alias("change"),
        rollup_delta_pct("spend", "baseline_spend").alias("delta_pct"),
        F.when(day_change != 0, as_double(change) / day_change).alias("change_share"),
    )


def baseline_only_pairs(
    items: DataFrame, first_run: dt.date, last_run: dt.date, lag_days: int = DEFAULT_LAG_DAYS
) -> DataFrame:
    """Per report day, pairs billed on the baseline day but not the report day (NULL keys match)."""
    pairs = pair_sums(
        items, first_run - dt.timedelta(days=lag_days), last_run - dt.timedelta(days=lag_days), lag_days=lag_days
    )
    return pairs.where((F.col("lines") == 0) & (F.col("baseline_lines") > 0)).select(
        "report_date", "project_id", "sku", as_double("baseline_sum").alias("baseline_cost")
    )


def zero_net_pairs(items: DataFrame, first_run: dt.date, last_run: dt.date, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Per report day, comparison lines left out because their cost nets to zero or is missing."""
    pairs = pair_sums(
        items, first_run - dt.timedelta(days=lag_days), last_run - dt.timedelta(days=lag_days), lag_days=lag_days
    )
    cmp = comparison_from_pairs(pairs)
    dropped = cmp.where(F.col("cost").isNull() | (F.col("cost") == 0))
    return to_output(dropped).select(
        "report_date", "project_id", "sku", "cost", "baseline_cost", F.col("lines").cast("long")
    )


def export_gaps(items: DataFrame) -> DataFrame:
    """Usage days inside the table's span with no billing row at all, and the report days they spoil.

    A missing day reports nothing on its own run (``report_date`` is the day
    itself) and leaves the next day's run without a baseline, so every line of
    ``next_report_date`` prints N/A and its totals have no delta. The per-day
    quality counts cannot show such days, since a day without rows has no row.

    The days present are a distinct over the usage day (combined before the
    shuffle, so one row per day and task moves). Each day is then compared with
    the next one present, and the days between them are missing.
    """
    present = with_usage_date(items).where(F.col("usage_date").isNotNull()).select("usage_date").distinct()
    following = F.lead("usage_date").over(Window.orderBy("usage_date"))  # one row per day
    gaps = present.withColumn("following", following).where(F.datediff("following", "usage_date") > 1)
    missing = gaps.select(F.explode(F.sequence(F.date_add("usage_date", 1), F.date_sub("following", 1))).alias("usage_date"))
    return missing.select(
        "usage_date",
        F.col("usage_date").alias("report_date"),
        F.date_add("usage_date", 1).alias("next_report_date"),
    )


def null_project_spend(items: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per report day, spend with no project, which the report can never compare with a baseline."""
    totals = daily_totals(items, first_day - dt.timedelta(days=1), last_day)
    by_day = Window.orderBy("usage_date")  # one row per day
    follows = F.date_add(F.lag("usage_date").over(by_day), 1) == F.col("usage_date")
    baseline = totals.withColumn("unmatched", F.when(follows, F.lag("null_project_cost").over(by_day)))
    null_cost = F.coalesce("null_project_cost", F.lit(0))
    return baseline.where(F.col("usage_date") >= F.lit(first_day)).select(
        F.col("usage_date").alias("report_date"),
        as_double(null_cost).alias("null_project_cost"),
        F.col("null_project_rows").cast("long"),
        as_double(F.coalesce("unmatched", F.lit(0))).alias("unmatched_baseline"),
        F.when(F.coalesce("spend", F.lit(0)) != 0, as_double(null_cost) / as_double("spend")).alias("share"),
    )


def restatement_audit(
    billing_items: DataFrame, first_day: dt.date, last_day: dt.date, lag_days: int = DEFAULT_LAG_DAYS
) -> DataFrame:
    """Per report day and project: cost as the scheduled run saw it, as the table stands now, and the gap.

    ``billing_items`` is the flattened billing table with ``export_time`` kept.
    """
    rows = with_usage_date(usage_window(billing_items, first_day, last_day))
    on_time = F.col("export_time") < _late_cutoff("usage_date", lag_days)
    cost0 = F.coalesce(money("cost"), F.lit(0))
    agg = rows.groupBy(F.col("usage_date").alias("report_date"), "project_id").agg(
        F.sum(F.when(on_time, cost0).otherwise(0)).alias("reported_cost"),
        F.sum(cost0).alias("current_cost"),
        F.count(F.when(~on_time, F.lit(1))).alias("late_rows"),
    )
    return agg.select(
        "report_date",
        "project_id",
        as_double("reported_cost").alias("reported_cost"),
        as_double("current_cost").alias("current_cost"),
        as_double(F.col("current_cost") - F.col("reported_cost")).alias("restated_cost"),
        F.col("late_rows").cast("long"),
    )
