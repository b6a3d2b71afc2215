"""Learned views of spend: anomaly flags on report lines and next-day forecasts.

Both models are window computations over daily series partitioned by project
(and SKU). A partition holds one row per day of history, so its size is bounded
by the calendar, not by the number of billing lines, however hot the project.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import as_double, money
from costlens.operators.compare import daily_cost_exact, usage_window, with_usage_date


def cost_anomaly_model(
    items: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    window_days: int = 28,
    min_history: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag report lines whose cost departs from the pair's usual daily cost beyond its daily noise.

    For each (project, SKU) pair and report day in [first_day, last_day] with a
    nonzero cost, the model looks back ``window_days`` days before the report
    day: ``expected_cost`` is the mean daily cost over the days the pair was
    billed, and ``noise`` the mean absolute day-over-day change over the same
    days (a missing previous day counts as zero cost). The score is the
    departure from expected in units of noise (with a floor of one cent and of
    5% of the expected cost, so flat series do not flag on rounding). A line is
    an anomaly when it has ``min_history`` billed days and ``|score| > threshold``.
    """
    history = usage_window(items, first_day - dt.timedelta(days=window_days + 1), last_day)
    daily = daily_cost_exact(history).withColumn("cost", as_double("cost")).withColumn(
        "dn", F.unix_date("usage_date")
    )
    series = Window.partitionBy("project_id", "sku").orderBy("dn")
    prev_dn = F.lag("dn").over(series)
    prev_cost = F.lag("cost").over(series)
    daily = daily.withColumn(
        "change",
        F.abs(F.coalesce(F.col("cost"), F.lit(0.0)) - F.when(prev_dn == F.col("dn") - 1, F.coalesce(prev_cost, F.lit(0.0))).otherwise(0.0)),
    )
    past = series.rangeBetween(-window_days, -1)
    scored = (
        daily.withColumn("expected_cost", F.avg("cost").over(past))
        .withColumn("noise", F.avg("change").over(past))
        .withColumn("history_days", F.count("cost").over(past))
    )
    scale = F.greatest(F.coalesce(F.col("noise"), F.lit(0.0)), F.lit(0.01), F.abs(F.col("expected_cost")) * 0.05)
    score = (F.col("cost") - F.col("expected_cost")) / scale
    return (
        scored.where(F.col("usage_date").between(F.lit(first_day), F.lit(last_day)))
        .where(F.col("cost").isNotNull() & (F.col("cost") != 0))
        .select(
            F.col("usage_date").alias("report_date"),
            "project_id",
            "sku",
            "cost",
            "expected_cost",
            "noise",
            F.col("history_days").cast("long"),
            score.alias("score"),
            ((F.col("history_days") >= min_history) & (F.abs(score) > threshold)).alias("is_anomaly"),
        )
    )


def project_daily_series(items: DataFrame) -> DataFrame:
    """Daily cost per project with every day of the project's span present (zero when unbilled)."""
    per_day = (
        with_usage_date(items)
        .where(F.col("usage_date").isNotNull())
        .groupBy("project_id", "usage_date")
        .agg(F.sum(money("cost")).alias("cost"))
    )
    following = F.lead("usage_date").over(Window.partitionBy("project_id").orderBy("usage_date"))
    until = F.coalesce(F.date_sub(following, 1), "usage_date")  # the day itself and the unbilled days after it
    days = per_day.withColumn("until", until).select(
        "project_id", "cost", F.posexplode(F.sequence("usage_date", "until")).alias("days_after", "usage_date")
    )
    cost = F.when(F.col("days_after") == 0, as_double("cost"))
    return days.select("project_id", "usage_date", F.coalesce(cost, F.lit(0.0)).alias("cost"))


def daily_cost_forecast(items: DataFrame, window_days: int = 28, season_days: int = 7, z: float = 1.96) -> DataFrame:
    """Forecast each project's cost for the next day from its daily history.

    For every day t of a project's history the model forecasts day t+1: the
    mean of the last ``season_days`` days plus the weekday effect, which is the
    mean of the same weekday over the last ``window_days`` days minus the mean
    of those days. ``lower`` and ``upper`` bound the forecast by ``z`` standard
    deviations of the project's recent one-day-ahead errors. ``actual_cost`` is
    the observed cost of t+1, NULL for the day after the last day of data, which
    is the forecast that warns before spend arrives.
    """
    series = project_daily_series(items).withColumn("dn", F.unix_date("usage_date"))
    w = Window.partitionBy("project_id").orderBy("dn")
    level = F.avg("cost").over(w.rangeBetween(-(season_days - 1), 0))
    window_mean = F.avg("cost").over(w.rangeBetween(-(window_days - 1), 0))
    weeks = max(window_days // season_days, 1)
    # Days t+1-7, t+1-14, ... share the weekday of t+1; the series is dense, so lags are days.
    same_weekday = [F.lag("cost", k * season_days - 1).over(w) for k in range(1, weeks + 1)]
    weekday_mean = sum((F.coalesce(c, F.lit(0.0)) for c in same_weekday), F.lit(0.0)) / sum(
        (F.when(c.isNotNull(), 1).otherwise(0) for c in same_weekday), F.lit(0)
    )
    history_days = F.row_number().over(w)
    forecast = level + F.when(history_days >= window_days, weekday_mean - window_mean).otherwise(0.0)
    made = series.select(
        "project_id",
        "dn",
        F.date_add("usage_date", 1).alias("forecast_date"),
        forecast.alias("forecast_cost"),
        F.lead("cost").over(w).alias("actual_cost"),
        history_days.cast("long").alias("history_days"),
    )
    err = Window.partitionBy("project_id").orderBy("dn").rowsBetween(-(window_days - 1), -1)
    # The errors known when forecasting t+1 are those of forecasts for days up to t.
    with_spread = made.withColumn("_err", F.col("actual_cost") - F.col("forecast_cost"))
    spread = F.stddev_samp("_err").over(err)
    return with_spread.select(
        "project_id",
        "forecast_date",
        "forecast_cost",
        (F.col("forecast_cost") - z * F.coalesce(spread, F.lit(0.0))).alias("lower"),
        (F.col("forecast_cost") + z * F.coalesce(spread, F.lit(0.0))).alias("upper"),
        "actual_cost",
        "history_days",
    )
