"""Daily sums and the day-over-day comparison.

The comparison puts each project and SKU's report-day cost beside its cost on
the day before. Written as a self-join, it would aggregate the two days
separately and shuffle both sides again for the join. Here every line is
emitted twice, once for its own day (as report-day cost) and once for the next
day (as baseline), and one grouped aggregation on (report_date, project_id, sku)
adds up both sides. That is one scan and one shuffle, with partial aggregation
before the shuffle absorbing hot projects, for one report day or a history of
thousands.

Money is summed as an exact decimal (``MONEY_TYPE``) so that a result never
depends on row order or partitioning; the public query functions cast it to
double at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import DEFAULT_LAG_DAYS
from costlens.functions.columns import (
    as_double,
    line_delta_pct,
    money,
    run_cutoff,
    sku_label,
    usage_date,
    utc_midnight,
)

KEYS = ["project_id", "sku"]
COMPARISON_COLUMNS = ["report_date", "project_id", "sku", "cost", "baseline_cost", "delta_pct"]


def run_date_to_report_day(run_date: dt.date, lag_days: int = DEFAULT_LAG_DAYS) -> dt.date:
    return run_date - dt.timedelta(days=lag_days)


def usage_window(items: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Lines whose usage started on a UTC day in [first_day, last_day].

    Written as a half-open range on the raw timestamp so that both bounds reach
    the Parquet reader as pushed filters (a ``to_date(...)`` predicate would not).
    """
    ts = F.col("usage_start_time")
    return items.where(
        (ts >= F.lit(utc_midnight(first_day))) & (ts < F.lit(utc_midnight(last_day + dt.timedelta(days=1))))
    )


def two_day_filter(items: DataFrame, run_date: dt.date, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Lines whose usage started on the report day (D-2) or the baseline day (D-3)."""
    report_day = run_date_to_report_day(run_date, lag_days)
    return usage_window(items, report_day - dt.timedelta(days=1), report_day)


def with_usage_date(items: DataFrame) -> DataFrame:
    return items.withColumn("usage_date", usage_date("usage_start_time"))


def daily_cost_exact(items: DataFrame) -> DataFrame:
    """Cost per usage day, project and SKU, as an exact decimal.

    NULL costs are ignored and a group of only NULL costs sums to NULL; rows
    without a usage time belong to no day and are left out.
    """
    return (
        with_usage_date(items)
        .where(F.col("usage_date").isNotNull())
        .groupBy("usage_date", *KEYS)
        .agg(F.sum(money("cost")).alias("cost"))
    )


def daily_cost(items: DataFrame) -> DataFrame:
    """Total cost per usage day, project and SKU over the whole table."""
    return daily_cost_exact(items).withColumn("cost", as_double("cost"))


def net_daily_cost(billing: DataFrame) -> DataFrame:
    """Cost before and after credits per usage day, project and SKU.

    Credits are the (negative) amounts in each line's ``credits`` array; a line
    without credits, or with an empty array, nets to its cost. NULL costs and
    NULL credit amounts are ignored, as in the other sums.
    """
    from costlens.sources.billing import utc_instant

    credit = F.aggregate(
        F.coalesce(F.col("credits"), F.array()),
        F.lit(0).cast("decimal(38,15)"),
        lambda acc, c: (acc + F.coalesce(c["amount"].cast("decimal(28,15)"), F.lit(0))).cast("decimal(38,15)"),
    )
    lines = billing.select(
        usage_date(utc_instant(billing, "usage_start_time")).alias("usage_date"),
        F.col("project.id").alias("project_id"),
        F.col("sku.description").alias("sku"),
        money("cost").alias("cost"),
        credit.alias("credits"),
    ).where(F.col("usage_date").isNotNull())
    return lines.groupBy("usage_date", *KEYS).agg(
        as_double(F.sum("cost")).alias("cost"),
        as_double(F.sum("credits")).alias("credits"),
        as_double(F.sum(F.coalesce(F.col("cost"), F.lit(0)) + F.col("credits"))).alias("net_cost"),
    )


def day_slice(daily: DataFrame, day: dt.date) -> DataFrame:
    """The daily cost rows of one day."""
    return daily.where(F.col("usage_date") == F.lit(day))


def pair_sums(
    items: DataFrame,
    first_report_day: dt.date | None,
    last_report_day: dt.date | None,
    report_days: DataFrame | None = None,
    as_of_run: bool = False,
    lag_days: int = DEFAULT_LAG_DAYS,
) -> DataFrame:
    """Report-day and baseline-day sums of every (report_date, project_id, sku) pair.

    Each line is emitted for its own day (``shift`` 0) and as the baseline of
    the next day (``shift`` 1); one aggregation adds both sides. Keys are grouped
    as Spark groups them, NULL with NULL, so callers decide how NULL keys match.
    With ``report_days`` (a DataFrame of ``report_date``) only those days inside
    the range are kept. With ``as_of_run`` each report day counts only the rows
    exported before its scheduled run (report day + lag at 09:00 UTC). Without
    bounds every usage day of the table is a report day.
    """
    bounded = first_report_day is not None and last_report_day is not None
    lines = usage_window(items, first_report_day - dt.timedelta(days=1), last_report_day) if bounded else items
    fanned = with_usage_date(lines).withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
    fanned = fanned.withColumn("report_date", F.date_add("usage_date", F.col("shift")))
    if bounded:
        fanned = fanned.where(F.col("report_date").between(F.lit(first_report_day), F.lit(last_report_day)))
    else:
        fanned = fanned.where(F.col("report_date").isNotNull())
    if as_of_run:
        fanned = fanned.where(F.col("export_time") < run_cutoff("report_date", lag_days))
    if report_days is not None:
        fanned = fanned.join(report_days.select("report_date").distinct(), "report_date", "left_semi")
    is_current = F.col("shift") == 0
    return fanned.groupBy("report_date", *KEYS).agg(
        F.sum(F.when(is_current, money("cost"))).alias("cost"),
        F.sum(F.when(~is_current, money("cost"))).alias("baseline_sum"),
        F.count(F.when(is_current, F.lit(1))).alias("lines"),
        F.count(F.when(~is_current, F.lit(1))).alias("baseline_lines"),
    )


def comparison_from_pairs(pairs: DataFrame) -> DataFrame:
    """Comparison rows from pair sums: pairs with a report-day line, baseline under plain equality."""
    keys_present = F.col("project_id").isNotNull() & F.col("sku").isNotNull()
    baseline = F.when(keys_present, F.col("baseline_sum"))
    return pairs.where(F.col("lines") > 0).select(
        "report_date",
        *KEYS,
        "cost",
        baseline.alias("baseline_cost"),
        line_delta_pct("cost", baseline).alias("delta_pct"),
        "lines",
    )


def comparison_exact(
    items: DataFrame,
    first_report_day: dt.date | None,
    last_report_day: dt.date | None,
    report_days: DataFrame | None = None,
    as_of_run: bool = False,
    lag_days: int = DEFAULT_LAG_DAYS,
) -> DataFrame:
    """Comparison rows for every report day in a range, with exact decimal money.

    One row per (report_date, project_id, sku) having a line on the report day.
    ``baseline_cost`` is the sum on the day before for the same project and SKU
    text under plain equality, so a NULL project or SKU never finds a baseline.
    """
    pairs = pair_sums(items, first_report_day, last_report_day, report_days, as_of_run, lag_days)
    return comparison_from_pairs(pairs).drop("lines")


def to_output(df: DataFrame, money_columns=("cost", "baseline_cost")) -> DataFrame:
    """Cast exact money columns to double for output."""
    for c in money_columns:
        if c in df.columns:
            df = df.withColumn(c, as_double(c))
    return df


def report_series(items: DataFrame, first_report_day: dt.date, last_report_day: dt.date) -> DataFrame:
    """The comparison one run per day would compute, for every report day in a range."""
    return to_output(comparison_exact(items, first_report_day, last_report_day))


def day_over_day_join(items: DataFrame, run_date: dt.date, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """The comparison of one run date: report-day cost beside baseline-day cost."""
    day = run_date_to_report_day(run_date, lag_days)
    return to_output(comparison_exact(items, day, day, lag_days=lag_days))


def report_as_of_run(
    billing_items: DataFrame, first_run_date: dt.date, last_run_date: dt.date, lag_days: int = DEFAULT_LAG_DAYS
) -> DataFrame:
    """The comparison each scheduled run saw, counting rows exported before it fired.

    ``billing_items`` is the flattened billing table with ``export_time`` kept.
    """
    return to_output(
        comparison_exact(
            billing_items,
            run_date_to_report_day(first_run_date, lag_days),
            run_date_to_report_day(last_run_date, lag_days),
            as_of_run=True,
            lag_days=lag_days,
        )
    )


def report_lines_exact(comparison: DataFrame) -> DataFrame:
    """The report lines: comparison rows whose report-day cost is neither zero nor NULL.

    A pair netting to exactly zero drops together with its baseline; negative and
    sub-cent costs stay. Each line gets its printed 45-character SKU label.
    """
    return comparison.where(F.col("cost") != 0).withColumn("sku_label", sku_label("sku"))


def drop_zero_cost(items: DataFrame, run_date: dt.date, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Report lines of one run date, with money as double."""
    day = run_date_to_report_day(run_date, lag_days)
    lines = report_lines_exact(comparison_exact(items, day, day, lag_days=lag_days))
    return to_output(lines).select(
        "report_date", "project_id", "sku", "sku_label", "cost", "baseline_cost", "delta_pct"
    )
