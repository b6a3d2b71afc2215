"""The billing export stored by usage day, and spend alerts, both kept current as rows land.

A stored table has a folder for each usage day, and in it one for each micro-batch
that brought rows for the day. Days stop getting rows after some weeks, so their
folders stay few, and a reader of two days opens only those. Nothing stored is
ever rewritten by a later batch. A batch that is run again after a stop writes the
same folders anew, and readers see a batch only once it is recorded as complete:
so nothing is lost or counted twice, and rows repeated in the export stay repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.config import DEFAULT_LAG_DAYS, MONEY_SUM_TYPE, RUN_HOUR_UTC
from costlens.functions.columns import as_double, day_start, money, usage_date
from costlens.operators.rollup import join_null_safe
from costlens.sources.billing import utc_instant
from costlens.sources.tables import read_parquet_or_empty
from costlens.streaming.daily import billing_stream, run_until_caught_up

HOUR_MICROS = 3600 * 1_000_000
INSTANTS_DDL = "project_id string, export_time timestamp, cost decimal(38,15)"
ALERTS_DDL = "project_id string, alert_time timestamp, cost_at_alert decimal(38,15), final_cost decimal(38,15), usage_date date"


def add_batch(rows: DataFrame, batch_id: int, path: str) -> bool:
    """Store ``rows``, which have a ``usage_date``, as batch ``batch_id``; False if it was complete already.

    Batch ids must rise. Large days are written by many tasks, small ones by one.
    """
    spark = rows.sparkSession
    if last_batch(spark, path) >= batch_id:
        return False
    batch = rows.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", "usage_date")
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("usage_date", "batch").parquet(f"{path}/rows")
    spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").parquet(f"{path}/complete")
    return True


def last_batch(spark: SparkSession, path: str) -> int:
    """The last complete batch, or -1."""
    return read_parquet_or_empty(spark, f"{path}/complete", "batch long").agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def days_since(spark: SparkSession, path: str, batch_id: int) -> list[dt.date]:
    """The usage days that complete batches after ``batch_id`` brought rows for, from the folders' names."""
    folders = read_parquet_or_empty(spark, f"{path}/rows", "usage_date date, batch long")
    recent = folders.where((F.col("batch") > batch_id) & (F.col("batch") <= last_batch(spark, path)))
    return sorted(r["usage_date"] for r in recent.where("usage_date is not null").select("usage_date").distinct().collect())


def read_days(
    spark: SparkSession, path: str, schema: T.StructType | str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """The stored rows with ``usage_date``; with bounds, only the folders of those days are read."""
    columns = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    stored = T.StructType([*columns.fields, T.StructField("usage_date", T.DateType()), T.StructField("batch", T.LongType())])
    rows = read_parquet_or_empty(spark, f"{path}/rows", stored).where(F.col("batch") <= last_batch(spark, path)).drop("batch")
    if first_day is not None:
        rows = rows.where(F.col("usage_date") >= F.lit(first_day))
    return rows if last_day is None else rows.where(F.col("usage_date") <= F.lit(last_day))


def read_report_days(spark: SparkSession, path: str, schema: T.StructType, run_date: dt.date, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """The stored billing rows that the report of one run date needs: its report day and the day before."""
    report_day = run_date - dt.timedelta(days=lag_days)
    return read_days(spark, path, schema, report_day - dt.timedelta(days=1), report_day).drop("usage_date")


def store_billing_days(
    spark: SparkSession, source_path: str, path: str, checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in every export file that landed since the last call, whole rows unchanged; returns the stored rows."""
    stream = billing_stream(spark, source_path, fmt, max_files_per_trigger)

    def batch(rows: DataFrame, batch_id: int) -> None:
        add_batch(rows.withColumn("usage_date", usage_date(utc_instant(rows, "usage_start_time"))), batch_id, path)

    run_until_caught_up(stream, batch, checkpoint)
    return read_days(spark, path, stream.schema)


def stored_day_summary(stored: DataFrame) -> DataFrame:
    """Per usage day: its rows, cost, and the first and last time that rows were exported."""
    exported = utc_instant(stored, "export_time")
    return stored.groupBy("usage_date").agg(
        F.count("*").alias("rows"), as_double(F.sum(money("cost"))).alias("cost"),
        F.min(exported).alias("first_export"), F.max(exported).alias("last_export"),
    )


def limit_crossings(instants: DataFrame, limit: float) -> DataFrame:
    """Where a project's cost of a usage day, added up in order of export, first exceeds ``limit``.

    ``instants`` has cost by usage_date, project_id and export_time. Running
    totals are taken over hours first and then inside each hour, so no task has to
    sort all of a busy project's day.
    """
    day = ["usage_date", "project_id"]
    hour = F.floor(F.unix_micros("export_time") / F.lit(HOUR_MICROS))
    exact = instants.withColumn("hour", hour).groupBy(*day, "hour", "export_time").agg(F.sum("cost").alias("cost"))
    hours = exact.groupBy(*day, "hour").agg(F.sum("cost").alias("in_hour"))
    so_far = F.sum("in_hour").over(Window.partitionBy(*day).orderBy("hour"))
    hours = hours.withColumns({"before": so_far - F.col("in_hour"), "final_cost": F.sum("in_hour").over(Window.partitionBy(*day))})
    running = F.sum("cost").over(Window.partitionBy(*day, "hour").orderBy("export_time"))
    totals = join_null_safe(exact.withColumn("running", running), hours.drop("in_hour"), [*day, "hour"])
    totals = totals.withColumn("total", (F.col("before") + F.col("running")).cast(MONEY_SUM_TYPE))
    over = totals.where(F.col("total") > F.lit(limit).cast(MONEY_SUM_TYPE)).groupBy(*day)
    first = over.agg(F.min(F.struct("export_time", "total")).alias("first"), F.first("final_cost").cast(MONEY_SUM_TYPE).alias("final_cost"))
    return first.select("project_id", F.col("first.export_time").alias("alert_time"), F.col("first.total").alias("cost_at_alert"), "final_cost", "usage_date")


def spend_limit_alerts(
    spark: SparkSession, source_path: str, path: str, checkpoint: str, limit: float = 100.0, lag_days: int = DEFAULT_LAG_DAYS,
    fmt: str = "parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert for each project and usage day whose cost exceeds ``limit``, written while the export streams in.

    Rows may arrive in any order, however late: each batch adds its sums by
    export time to the stored ones, and the alerts of the days it has rows for are
    worked out anew. So a late row can move an alert, or bring one about.
    ``lead_hours`` is how long before the day's report the limit was passed.
    """
    stream = billing_stream(spark, source_path, fmt, max_files_per_trigger)

    def batch(rows: DataFrame, batch_id: int) -> None:
        cost = F.coalesce(money("cost"), F.lit(0))
        keys = {"usage_date": usage_date(utc_instant(rows, "usage_start_time")), "project_id": F.col("project.id")}
        sums = rows.select(*[c.alias(k) for k, c in keys.items()], utc_instant(rows, "export_time").alias("export_time"), cost.alias("cost"))
        sums = sums.where("usage_date is not null").groupBy("usage_date", "project_id", "export_time")
        add_batch(sums.agg(F.sum("cost").cast(MONEY_SUM_TYPE).alias("cost")), batch_id, f"{path}/sums")
        days = days_since(spark, f"{path}/sums", batch_id - 1)
        touched = read_days(spark, f"{path}/sums", INSTANTS_DDL).where(F.col("usage_date").isin(days))
        found = limit_crossings(touched, limit)
        replace_days(found, days, f"{path}/alerts")

    run_until_caught_up(stream, batch, checkpoint)
    alerts = read_parquet_or_empty(spark, f"{path}/alerts", ALERTS_DDL).where("alert_time is not null")
    lead = F.unix_micros(day_start("usage_date", lag_days * 24 + RUN_HOUR_UTC)) - F.unix_micros("alert_time")
    return alerts.select(
        "usage_date", "project_id", "alert_time", as_double("cost_at_alert").alias("cost_at_alert"),
        as_double("final_cost").alias("final_cost"), F.floor(lead / F.lit(HOUR_MICROS)).alias("lead_hours"),
    )


def replace_days(rows: DataFrame, days: list[dt.date], path: str) -> None:
    """Replace the stored ``rows`` of ``days``; a day left without any gets an empty row, so that its old ones go."""
    blank = rows.sparkSession.createDataFrame([(day,) for day in days], "usage_date date")
    every = rows.unionByName(blank, allowMissingColumns=True)
    every.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("usage_date").parquet(path)
