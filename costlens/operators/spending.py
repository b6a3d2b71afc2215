"""Spend seen from the reader's side: by month, team, price list, cause of change and dimension.

Every function takes the raw billing export and returns one result for its whole
history. Money is added up as exact decimals and turned into doubles at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.config import MONEY_SUM_TYPE, RUN_HOUR_UTC
from costlens.functions.columns import as_double, day_start, money, rollup_delta_pct, usage_date
from costlens.sources.billing import utc_instant

OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0).cast(MONEY_SUM_TYPE))


def _with_day(billing: DataFrame) -> DataFrame:
    """The export with ``usage_date`` and ``project_id``; rows without a usage time belong to no day."""
    day = usage_date(utc_instant(billing, "usage_start_time"))
    return billing.withColumns({"usage_date": day, "project_id": F.col("project.id")}).where("usage_date is not null")


def month_to_date_spend(billing: DataFrame) -> DataFrame:
    """Per calendar day and project, spend since the first of the month beside the same stretch of last month.

    Every project has every day from the table's first to its last, days without
    rows included. A stretch that last month was too short for ends on that
    month's last day. Each running total is sent to its own day and to the days
    of the next month that it is compared with, so one aggregation pairs them.
    """
    daily = _with_day(billing).groupBy("project_id", "usage_date").agg(F.sum(money("cost")).alias("cost"))
    overall = Window.partitionBy()  # over one row for each project
    projects = daily.groupBy("project_id").agg(F.min("usage_date").alias("first"), F.max("usage_date").alias("last"))
    spans = projects.select("project_id", F.min("first").over(overall).alias("first"), F.max("last").over(overall).alias("last"))
    calendar = spans.select("project_id", F.explode(F.sequence("first", "last")).alias("usage_date"), F.lit(None).cast(MONEY_SUM_TYPE).alias("cost"))
    filled = daily.unionByName(calendar).groupBy("project_id", "usage_date").agg(_or_zero(F.sum("cost")).alias("cost"))

    month = F.trunc("usage_date", "month")
    so_far = Window.partitionBy("project_id", month).orderBy("usage_date")
    running = filled.withColumn("total", F.sum("cost").over(so_far))
    next_month = F.add_months(month, 1)
    same_day = F.date_add(next_month, F.dayofmonth("usage_date") - 1)
    until = F.when(F.col("usage_date") == F.last_day("usage_date"), F.last_day(next_month)).otherwise(same_day)
    fits = same_day <= F.last_day(next_month)
    later = F.when(fits, F.sequence(same_day, F.greatest(same_day, until))).otherwise(F.array().cast("array<date>"))
    sent = running.select("project_id", "total", F.posexplode(F.concat(F.array("usage_date"), later)).alias("place", "usage_date"))
    both = sent.groupBy("usage_date", "project_id").agg(
        F.max(F.when(F.col("place") == 0, F.col("total"))).alias("now"), F.max(F.when(F.col("place") > 0, F.col("total"))).alias("before")
    )
    both = both.where("now is not null").withColumn("before", _or_zero(F.col("before")))
    return both.select(
        "usage_date", "project_id", as_double("now").alias("month_to_date"), as_double("before").alias("last_month_to_date"),
        rollup_delta_pct("now", "before").alias("delta_pct"),
    )


def label_value(labels: Column, key: str) -> Column:
    """The value of the first label with ``key``, without white space around it; NULL if there is none."""
    first = F.get(F.filter(labels, lambda label: label["key"] == key), F.lit(0))["value"]
    return F.nullif(F.regexp_replace(first, OUTER_SPACE, ""), F.lit(""))


def team_chargeback(billing: DataFrame, label_key: str = "team") -> DataFrame:
    """Per month, project and team, its own cost and its part of the project's unlabelled cost.

    Unlabelled cost is shared out in proportion to own cost among teams where
    that is positive. Each team gets the difference between two running shares,
    the last of which is the whole, so the parts add up to it exactly. Where no
    team's own cost is positive, unlabelled cost stays in a row of its own.
    """
    month = F.trunc("usage_date", "month").alias("month")
    costs = _with_day(billing).groupBy(month, "project_id", label_value(F.col("labels"), label_key).alias("team"))
    costs = costs.agg(_or_zero(F.sum(money("cost"))).alias("direct"))
    project = Window.partitionBy("month", "project_id")
    weight = F.when(F.col("team").isNotNull() & (F.col("direct") > 0), F.col("direct")).otherwise(F.lit(0).cast(MONEY_SUM_TYPE))
    costs = costs.withColumn("weight", weight).withColumns({
        "weights": F.sum("weight").over(project),
        "so_far": F.sum("weight").over(project.orderBy(F.asc_nulls_first("team"))),
        "unlabelled": _or_zero(F.sum(F.when(F.col("team").isNull(), F.col("direct"))).over(project)),
    })

    def share(part: Column) -> Column:
        partly = as_double("unlabelled") * as_double(part) / as_double("weights")
        return F.when(part == F.col("weights"), F.col("unlabelled")).otherwise(partly.cast(MONEY_SUM_TYPE))

    shared = F.when(F.col("weight") > 0, share(F.col("so_far")) - share(F.col("so_far") - F.col("weight"))).otherwise(0)
    charged = costs.where("team is not null or weights = 0").withColumn("shared", shared.cast(MONEY_SUM_TYPE))
    return charged.select(
        "month", "project_id", "team", as_double("direct").alias("direct_cost"), as_double("shared").alias("shared_cost"),
        as_double(F.col("direct") + F.col("shared")).alias("total_cost"),
    )


def report_lag_choice(billing: DataFrame, longest_lag: int = 14) -> DataFrame:
    """Per reporting lag in days, what reports with that lag would have missed of each day's cost.

    Each row is filed under the first lag whose run sees it, in one pass; all the
    rest works on a few sums for each day. Only days whose run with the longest
    lag had come by the latest export count, the same ones for every lag.
    """
    rows = _with_day(billing).withColumn("exported", utc_instant(billing, "export_time"))
    day_micros = 24 * 3600 * 1_000_000
    waited = F.unix_micros("exported") - F.unix_micros(day_start("usage_date", RUN_HOUR_UTC))
    first_lag = F.floor(waited / F.lit(day_micros)) + 1
    filed = rows.groupBy("usage_date", F.least(F.greatest(first_lag, F.lit(1)), F.lit(longest_lag + 1)).alias("seen_at")).agg(
        _or_zero(F.sum(money("cost"))).alias("cost"), F.count("*").alias("rows"), F.max("exported").alias("exported")
    )
    latest = F.max("exported").over(Window.partitionBy())  # over a few rows for each day
    counted = filed.withColumn("latest", latest).where(day_start("usage_date", longest_lag * 24 + RUN_HOUR_UTC) <= F.col("latest"))
    lags = F.sequence(F.lit(1), F.lit(longest_lag)).cast("array<bigint>")
    by_lag = counted.withColumn("lag_days", F.explode(lags)).withColumn("missed", F.col("seen_at") > F.col("lag_days"))
    days = by_lag.groupBy("lag_days", "usage_date").agg(
        F.sum("cost").alias("full_cost"), _or_zero(F.sum(F.when(F.col("missed"), F.col("cost")))).alias("late_cost"),
        F.sum(F.when(F.col("missed"), F.col("rows")).otherwise(0)).alias("late_rows"),
    )
    gap = F.when(F.col("full_cost") != 0, F.abs(as_double("late_cost")) / F.abs(as_double("full_cost")))
    found = days.groupBy("lag_days").agg(
        F.count("*").alias("days"), F.sum("late_rows").alias("late_rows"), F.sum("late_cost").alias("late_cost"),
        F.avg(gap).alias("mean_gap"), F.max(gap).alias("worst_gap"),
    )
    every_lag = billing.sparkSession.range(1, longest_lag + 1).withColumnRenamed("id", "lag_days")
    return every_lag.join(found, "lag_days", "left").select(
        "lag_days", F.coalesce("days", F.lit(0)).alias("days"), F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
        as_double(_or_zero(F.col("late_cost"))).alias("late_cost"), "mean_gap", "worst_gap",
    )


def usage_rerating(billing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per usage day and SKU id, billed cost beside the metered usage priced from the price list.

    Rows are priced if they are regular usage with a cost and an amount in the
    unit of the price list; the cost of all others is kept apart. ``catalog``
    holds each SKU once.
    """
    prices = catalog.select(F.col("sku_id").alias("listed"), "usage_unit", "unit_price")
    rows = _with_day(billing).withColumn("sku_id", F.col("sku.id")).join(prices, F.col("sku_id") == F.col("listed"), "left")
    complete = F.col("cost").isNotNull() & F.col("usage.amount").isNotNull() & F.col("unit_price").isNotNull()
    rated = complete & F.coalesce((F.col("cost_type") == "regular") & (F.col("usage.unit") == F.col("usage_unit")), F.lit(False))
    rows = rows.select("usage_date", "sku_id", "cost", rated.alias("rated"), (F.col("usage.amount") * F.col("unit_price")).alias("list_price"))

    def total(condition: Column, amount: str) -> Column:
        return _or_zero(F.sum(F.when(condition, F.col(amount).cast(MONEY_SUM_TYPE))))

    sums = rows.groupBy("usage_date", "sku_id").agg(
        F.count_if("rated").alias("rated_rows"), F.count_if(~F.col("rated")).alias("unrated_rows"),
        total(F.col("rated"), "cost").alias("billed"), total(F.col("rated"), "list_price").alias("listed"),
        total(~F.col("rated"), "cost").alias("unrated"),
    )
    return sums.select(
        "usage_date", "sku_id", "rated_rows", "unrated_rows", as_double("billed").alias("billed_cost"), as_double("listed").alias("list_cost"),
        as_double(F.col("billed") - F.col("listed")).alias("over_list"), as_double("unrated").alias("unrated_cost"),
    )


def spend_change_bridge(billing: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Per report day and project, the steps that lead from the baseline day's spend to the report day's.

    A service (project, SKU text and unit) either started, stopped or ran on both
    days. Of the last, the change splits into more or less usage at the old rate
    and a changed rate, where both days have usage; otherwise it is
    ``other_change``. The days default to the table's first and last.
    """
    rows = _with_day(billing)
    if first_day is None or last_day is None:
        span = rows.agg(F.min("usage_date"), F.max("usage_date")).first()
        first_day, last_day = first_day or span[0], last_day or span[1]
    item = [F.col("sku.description").alias("sku"), F.col("usage.unit").alias("unit")]
    rows = rows.select("usage_date", "project_id", *item, money("cost").alias("cost"), F.col("usage.amount").alias("amount"))
    daily = rows.groupBy("usage_date", "project_id", "sku", "unit").agg(
        _or_zero(F.sum("cost")).alias("cost"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )
    sent = daily.withColumn("after", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("report_date", F.date_add("usage_date", F.col("after")))
    sent = sent.where(F.col("report_date").between(F.lit(first_day), F.lit(last_day)))

    def on(after: int, column: str) -> Column:
        return F.max(F.when(F.col("after") == after, F.col(column)))

    pairs = sent.groupBy("report_date", "project_id", "sku", "unit").agg(
        on(1, "cost").alias("c0"), on(1, "amount").alias("q0"), on(0, "cost").alias("c1"), on(0, "amount").alias("q1")
    )
    c0, c1, q0, q1 = (F.col(c) for c in ("c0", "c1", "q0", "q1"))
    at_old_rate = F.when((q0 > 0) & (q1 > 0), (as_double(c0) * q1 / q0).cast(MONEY_SUM_TYPE))
    pairs = pairs.withColumn("at_old_rate", at_old_rate)
    split = F.col("at_old_rate").isNotNull()
    steps = {
        "baseline_spend": c0, "started": F.when(c0.isNull(), c1), "stopped": F.when(c1.isNull(), -c0),
        "usage_effect": F.when(split, F.col("at_old_rate") - c0), "rate_effect": F.when(split, c1 - F.col("at_old_rate")),
        "other_change": F.when(~split, c1 - c0), "spend": c1,
    }
    sums = [as_double(_or_zero(F.sum(step))).alias(name) for name, step in steps.items()]
    return pairs.groupBy("report_date", "project_id").agg(*sums)


def daily_spend_cube(billing: DataFrame) -> DataFrame:
    """Per usage day, rows and cost by project, service and region in every combination, subtotals included.

    A dimension that is totalled has its flag set, which tells it from a missing
    value in the data. The export is first reduced to one row for each full
    combination, and only that is expanded to the eight subsets.
    """
    dimensions = ["project_id", "service_name", "region"]
    rows = _with_day(billing).withColumns({"service_name": F.col("service.description"), "region": F.col("location.region")})
    finest = rows.groupBy("usage_date", *dimensions).agg(F.count("*").alias("n"), F.sum(money("cost")).alias("cost"))
    subsets = [["usage_date", *[d for i, d in enumerate(dimensions) if kept >> i & 1]] for kept in range(8)]
    flags = [F.grouping(d).cast("boolean").alias(f"all_{d}") for d in dimensions]
    cube = finest.groupingSets(subsets, "usage_date", *dimensions).agg(F.sum("n").alias("rows"), F.sum("cost").alias("cost"), *flags)
    return cube.select(
        "usage_date", F.col("all_project_id").alias("all_projects"), "project_id", F.col("all_service_name").alias("all_services"),
        F.col("service_name").alias("service"), F.col("all_region").alias("all_regions"), "region", "rows", as_double("cost").alias("cost"),
    )


def running_services(billing: DataFrame) -> DataFrame:
    """Per project and SKU, the unbroken stretches of days with cost: their ends, cost and gap to the one before.

    A day counts if its cost adds up to anything but zero, as for a report line.
    ``running`` says whether a stretch reaches the latest usage day of the table.
    """
    daily = _with_day(billing).groupBy("project_id", F.col("sku.description").alias("sku"), "usage_date").agg(F.sum(money("cost")).alias("cost"))
    latest = _with_day(billing).agg(F.max("usage_date")).first()[0]
    pair = Window.partitionBy("project_id", "sku").orderBy("usage_date")
    # Days in a row and their places in a row differ by the same date all along a stretch.
    start = F.date_sub("usage_date", F.row_number().over(pair))
    stretches = daily.where("cost != 0").withColumn("start", start).groupBy("project_id", "sku", "start").agg(
        F.min("usage_date").alias("first_day"), F.max("usage_date").alias("last_day"), F.count("*").alias("days"), as_double(F.sum("cost")).alias("cost")
    )
    before = F.lag("last_day").over(Window.partitionBy("project_id", "sku").orderBy("first_day"))
    gaps = stretches.withColumn("gap_days", (F.datediff("first_day", before) - 1).cast("long"))
    return gaps.select(
        "project_id", "sku", "first_day", "last_day", "days", "cost", "gap_days", (F.col("last_day") == F.lit(latest)).alias("running")
    )


def spread_daily_cost(billing: DataFrame) -> DataFrame:
    """Per usage day and project, cost as the report books it beside cost spread over the time it covers.

    A row's days take their parts as differences of running parts, the last of
    which is the whole cost, so nothing is lost in rounding. Usage that ends at
    midnight does not reach the new day.
    """
    rows = _with_day(billing).select(
        "project_id", "usage_date", _or_zero(money("cost")).alias("cost"),
        F.unix_micros(utc_instant(billing, "usage_start_time")).alias("start"), F.unix_micros(utc_instant(billing, "usage_end_time")).alias("end"),
    )
    last_day = F.when(F.col("end") > F.col("start"), usage_date(F.timestamp_micros(F.col("end") - 1))).otherwise(F.col("usage_date"))
    parts = rows.withColumns({"first_day": F.col("usage_date"), "last_day": last_day})
    parts = parts.withColumn("usage_date", F.explode(F.sequence("first_day", "last_day")))

    def until(day: Column) -> Column:
        """The cost of the time before ``day``."""
        passed = F.unix_micros(day_start(day)) - F.col("start")
        partly = as_double("cost") * passed / F.greatest(F.col("end") - F.col("start"), F.lit(1))
        return F.when(day <= F.col("first_day"), F.lit(0)).when(day > F.col("last_day"), F.col("cost")).otherwise(partly.cast(MONEY_SUM_TYPE))

    share = (until(F.date_add("usage_date", 1)) - until(F.col("usage_date"))).cast(MONEY_SUM_TYPE)
    reported = F.when(F.col("usage_date") == F.col("first_day"), F.col("cost"))
    return parts.groupBy("usage_date", "project_id").agg(
        as_double(_or_zero(F.sum(reported))).alias("reported_cost"), as_double(F.sum(share)).alias("spread_cost")
    )


def next_morning_estimate(billing: DataFrame, history_days: int = 28) -> DataFrame:
    """Per usage day, its full cost as it can be estimated at 09:00 UTC on the next day, beside the final cost.

    What has landed by then is scaled up by the part that usually has: over the
    days before, cost exported by each day's own next morning out of all cost
    exported so far. ``landed`` is the first usage day whose next morning comes after a
    row's export. Cost is added up by usage day and ``landed`` first; these few
    sums are then sent to every later day that learns from them.
    """
    shifted = F.timestamp_micros(F.unix_micros(utc_instant(billing, "export_time")) - RUN_HOUR_UTC * 3_600_000_000)
    rows = _with_day(billing.withColumn("_landed", usage_date(shifted)))
    last = F.date_add("usage_date", history_days)
    landed = F.least(F.greatest("_landed", "usage_date"), F.date_add(last, 1))
    sums = rows.groupBy("usage_date", landed.alias("landed")).agg(_or_zero(F.sum(money("cost"))).alias("cost"))
    start = F.greatest("landed", F.date_add("usage_date", 1))
    later = F.when(start <= last, F.sequence(start, F.greatest(start, last))).otherwise(F.array().cast("array<date>"))
    in_time = F.when(F.col("landed") == F.col("usage_date"), F.col("cost"))
    sent = sums.select("cost", in_time.alias("in_time"), F.posexplode(F.concat(F.array("usage_date"), later)).alias("place", "usage_date"))

    def total(column: str, own: bool) -> Column:
        return F.sum(F.when((F.col("place") == 0) == F.lit(own), F.col(column)))

    days = sent.groupBy("usage_date").agg(
        total("in_time", True).alias("seen"), total("cost", True).alias("final"), total("in_time", False).alias("prompt"), total("cost", False).alias("known")
    ).where("final is not null")
    share = F.when((F.col("prompt") > 0) & (F.col("known") > 0), as_double("prompt") / as_double("known"))
    seen = as_double(_or_zero(F.col("seen")))
    return days.select("usage_date", seen.alias("seen_cost"), share.alias("usual_share"), (seen / share).alias("estimate"), as_double("final").alias("final_cost"))


def cost_level_shifts(billing: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None, shortest: int = 7) -> DataFrame:
    """Per project, the day that best cuts its daily cost into two levels, with the mean cost before and after.

    Days without rows cost 0, and neither part is shorter than ``shortest`` days.
    The best cut leaves the least squared distance from the parts' means, the
    earliest of equals; ``explained`` is the part of the squared distance from
    the overall mean that it removes. Projects whose cost never changes are left out.
    """
    dated = _with_day(billing)
    if first_day is None or last_day is None:
        low, high = dated.agg(F.min("usage_date"), F.max("usage_date")).first()
        first_day, last_day = first_day or low, last_day or high
    span = [F.lit(day).cast("date") for day in (first_day, last_day)]
    daily = dated.where(F.col("usage_date").between(*span)).groupBy("project_id", "usage_date").agg(F.sum(money("cost")).alias("cost"))
    days = F.when(span[0] <= span[1], F.sequence(span[0], F.greatest(*span)))
    calendar = daily.select("project_id").distinct().select("project_id", F.explode(days).alias("usage_date"), F.lit(None).cast(MONEY_SUM_TYPE).alias("cost"))
    filled = daily.unionByName(calendar).groupBy("project_id", "usage_date").agg(_or_zero(F.sum("cost")).alias("cost"))

    project = Window.partitionBy("project_id")
    earlier = project.orderBy("usage_date").rowsBetween(Window.unboundedPreceding, -1)
    series = filled.select(
        "project_id", "usage_date", "cost", F.count("*").over(earlier).alias("n_before"), F.sum("cost").over(earlier).alias("sum_before"),
        F.count("*").over(project).alias("n"), F.sum("cost").over(project).alias("total"),
    )
    n_after = F.col("n") - F.col("n_before")
    before = as_double("sum_before") / F.nullif("n_before", F.lit(0))
    after = as_double(F.col("total") - F.col("sum_before")) / n_after
    allowed = (F.col("n_before") >= max(shortest, 1)) & (n_after >= max(shortest, 1))
    removed = F.when(allowed, (before - after) ** 2 * F.col("n_before") * n_after / F.col("n"))
    spread = F.sum((as_double("cost") - as_double("total") / F.col("n")) ** 2).over(project)
    changes = F.min("cost").over(project) < F.max("cost").over(project)
    cuts = series.select("project_id", "usage_date", before.alias("before"), after.alias("after"), removed.alias("removed"), spread.alias("spread"), changes.alias("changes"))
    cuts = cuts.where("changes and removed is not null").withColumn("explained", F.col("removed") / F.col("spread"))
    # Rounded, so that equal cuts stay equal however their sums were rounded.
    best = F.max_by(F.struct("usage_date", "before", "after", "explained"), F.struct(F.round("explained", 12), -F.unix_date("usage_date")))
    found = cuts.groupBy("project_id").agg(best.alias("best"))
    return found.select(
        "project_id", F.col("best.usage_date").alias("shift_date"), F.col("best.before").alias("mean_before"),
        F.col("best.after").alias("mean_after"), F.col("best.explained").alias("explained"),
    )


def commitment_plan(billing: DataFrame, catalog: DataFrame, discount: float = 0.3) -> DataFrame:
    """Per SKU, the hourly usage to commit to in advance at a discount, with the cost of all hours without and with it.

    A commitment is paid for in every hour of the table's span; usage above it
    costs list price. One more unit pays as long as more than ``1 - discount``
    of the hours use it, so the best commitment is an hour's usage or nothing.
    Usage counts if the price list sells the SKU in the same unit.
    """
    hour = F.floor(F.unix_micros(utc_instant(billing, "usage_start_time")) / 3_600_000_000)
    rows = billing.select(F.col("sku.id").alias("sku_id"), F.col("usage.unit").alias("usage_unit"), F.col("usage.amount").cast(MONEY_SUM_TYPE).alias("amount"), hour.alias("hour"))
    low, high = rows.agg(F.min("hour"), F.max("hour")).first()
    hours = 0 if low is None else high - low + 1
    worth_it = round((1 - discount) * hours, 6)

    hourly = rows.where("hour is not null").groupBy("sku_id", "usage_unit", "hour").agg(_or_zero(F.sum("amount")).alias("total"))
    sold = hourly.join(catalog.where("not retired").select("sku_id", "usage_unit", "unit_price"), ["sku_id", "usage_unit"])
    used = sold.select("sku_id", "unit_price", F.greatest(as_double("total"), F.lit(0.0)).alias("used"))
    sku = Window.partitionBy("sku_id")
    more = F.rank().over(sku.orderBy(F.desc("used"))) - 1  # hours with more usage than this one
    level = F.min(F.when(F.col("more") <= worth_it, F.col("used"))).over(sku)
    busy = F.count_if(F.col("used") > 0).over(sku)
    needless = (busy <= worth_it) | (F.col("unit_price") == 0)
    planned = used.withColumn("more", more).withColumn("committed", F.when(needless, 0.0).otherwise(level))
    above = F.sum(F.greatest(F.col("used") - F.col("committed"), F.lit(0.0)))
    costs = planned.groupBy("sku_id", "unit_price", "committed").agg(F.sum("used").alias("all"), above.alias("above"))
    list_cost = F.col("unit_price") * F.col("all")
    plan_cost = F.col("unit_price") * ((1 - discount) * hours * F.col("committed") + F.col("above"))
    return costs.select("sku_id", "committed", list_cost.alias("list_cost"), F.least(plan_cost, list_cost).alias("plan_cost"))
