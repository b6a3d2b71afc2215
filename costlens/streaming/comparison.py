"""A stored day-over-day comparison, kept current as export rows land.

Newly landed rows can only change the report days they fall on and the day
after (whose baseline they are). Each batch of rows therefore (1) adds its
daily sums to the daily table (see ``costlens.streaming.daily``), and
(2) recomputes the comparison of just those report days from the daily store
and replaces their partitions of the comparison table. Untouched days stay as
they are. Replaying a batch rewrites the same partitions with the same rows.

The comparison table keeps money as exact decimals, so reports rendered from it
match reports computed from the full table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.config import DEFAULT_FALLBACK_TEXT
from costlens.functions.columns import line_delta_pct, usage_date
from costlens.operators.compare import comparison_exact, report_lines_exact, to_output
from costlens.sources.billing import nested_projection
from costlens.sources.outbox import write_outbox
from costlens.sources.tables import materialize, read_parquet_or_empty
from costlens.streaming.day_store import days_since, last_batch, read_days
from costlens.streaming.daily import billing_stream, merge_into_daily, read_daily_cost, run_until_caught_up

COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("project_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("cost", T.DecimalType(38, 15)),
        T.StructField("baseline_cost", T.DecimalType(38, 15)),
        T.StructField("delta_pct", T.LongType()),
        T.StructField("report_date", T.DateType()),
    ]
)


def store_paths(root: str) -> tuple[str, str, str]:
    """Daily table, comparison table and the usage days' states under one root folder."""
    root = root.rstrip("/")
    return f"{root}/daily", f"{root}/comparison", f"{root}/day_states"


def comparison_of_days(daily: DataFrame, report_days: DataFrame) -> DataFrame:
    """Comparison rows of the given report days from daily sums."""
    fanned = daily.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "report_date", F.date_add("usage_date", F.col("shift"))
    )
    fanned = fanned.join(report_days.select("report_date").distinct(), "report_date", "left_semi")
    current = F.col("shift") == 0
    sums = fanned.groupBy("report_date", "project_id", "sku").agg(
        F.sum(F.when(current, F.col("cost"))).alias("cost"),
        F.sum(F.when(~current, F.col("cost"))).alias("baseline_sum"),
        F.count(F.when(current, F.lit(1))).alias("current_rows"),
    )
    keys_present = F.col("project_id").isNotNull() & F.col("sku").isNotNull()
    baseline = F.when(keys_present, F.col("baseline_sum"))
    return sums.where(F.col("current_rows") > 0).select(
        "project_id",
        "sku",
        "cost",
        baseline.alias("baseline_cost"),
        line_delta_pct("cost", baseline).alias("delta_pct"),
        "report_date",
    )


def read_comparison(spark: SparkSession, comparison_path: str, exact: bool = False) -> DataFrame:
    df = read_parquet_or_empty(spark, comparison_path, COMPARISON_SCHEMA).select("report_date", "project_id", "sku", "cost", "baseline_cost", "delta_pct")
    return df if exact else to_output(df)


def merge_batch(spark: SparkSession, items: DataFrame, batch_id: int, root: str) -> list[dt.date]:
    """Merge one batch of flattened billing rows into the stored comparison.

    Returns the report days whose comparison was recomputed.
    """
    daily_path, comparison_path, _ = store_paths(root)
    touched = merge_into_daily(items, batch_id, daily_path)
    if not touched:
        return []
    affected = sorted(set(touched) | {d + dt.timedelta(days=1) for d in touched})
    days = spark.createDataFrame([(d,) for d in affected], "report_date date")
    needed = sorted(set(affected) | {d - dt.timedelta(days=1) for d in affected})
    daily = read_daily_cost(spark, daily_path, exact=True).where(F.col("usage_date").isin(needed))
    fresh = comparison_of_days(daily, days)
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(comparison_path)
    )
    return affected


def streaming_comparison(
    spark: SparkSession, source_path: str, root: str, checkpoint: str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the comparison of every report day current over the streamed export; returns it."""
    stream = billing_stream(spark, source_path, fmt, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_batch(spark, nested_projection(df), batch_id, root)

    run_until_caught_up(stream, batch, checkpoint)
    return read_comparison(spark, store_paths(root)[1])


DAY_STATE_DDL = "rows bigint, content decimal(38,0), usage_date date"


def day_states(items: DataFrame) -> DataFrame:
    """Per usage day, its number of rows and the sum of their hashes: equal only if the day's rows are."""
    content = F.sum(F.xxhash64("project_id", "sku", "cost").cast("decimal(38,0)"))
    days = items.withColumn("usage_date", usage_date("usage_start_time")).where("usage_date is not null")
    return days.groupBy("usage_date").agg(F.count("*").alias("rows"), content.alias("content"))


def comparison_history_merge(spark: SparkSession, billing: DataFrame, root: str) -> DataFrame:
    """Bring the stored comparison up to date with ``billing``, the raw export as landed so far; returns it.

    Every usage day's state is kept beside the comparison. Days whose state
    differs from the stored one, and the days after them, are recomputed from the
    export and replaced. So the result always equals a full recompute, however
    the export grew; rows landed twice or out of order do no harm. States are
    written last: a merge that stopped half way is done again.
    """
    _, comparison_path, states_path = store_paths(root)
    items = nested_projection(billing)
    now = materialize(day_states(items), required=True)
    seen = read_parquet_or_empty(spark, states_path, DAY_STATE_DDL)
    known = seen.select("usage_date", F.col("rows").alias("old_rows"), F.col("content").alias("old_content"))
    same = (F.col("rows") == F.col("old_rows")) & F.col("content").eqNullSafe(F.col("old_content"))
    differing = now.join(known, "usage_date", "full").where(~F.coalesce(same, F.lit(False)))
    # At most one date for each calendar day of the export.
    changed = {r["usage_date"] for r in differing.select("usage_date").collect()}
    if changed:
        affected = sorted(changed | {day + dt.timedelta(days=1) for day in changed})
        days = spark.createDataFrame([(day,) for day in affected], "report_date date")
        fresh = comparison_exact(items, affected[0], affected[-1], report_days=days)
        _replace_days(fresh.select(*COMPARISON_SCHEMA.names), comparison_path, "report_date")
        _replace_days(now.where(F.col("usage_date").isin(sorted(changed))), states_path, "usage_date")
    present = now.select(F.col("usage_date").alias("report_date"))
    return read_comparison(spark, comparison_path).join(F.broadcast(present), "report_date", "left_semi")


def merge_stored_days(spark: SparkSession, days_path: str, schema: T.StructType, root: str) -> DataFrame:
    """Bring the stored comparison up to date with the billing export stored by usage day; returns it.

    Only report days that newly stored rows bear on are computed anew, and only
    their days and the ones before are read. The batch reached is recorded last,
    so a merge that stopped half way is done again.
    """
    comparison_path, merged_path = store_paths(root)[1], f"{root.rstrip('/')}/merged"
    merged = read_parquet_or_empty(spark, merged_path, "batch long").agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    latest = last_batch(spark, days_path)
    changed = days_since(spark, days_path, merged)
    if changed:
        affected = sorted({day + dt.timedelta(days=n) for day in changed for n in (0, 1)})
        needed = sorted({day - dt.timedelta(days=n) for day in affected for n in (0, 1)})
        items = nested_projection(read_days(spark, days_path, schema).where(F.col("usage_date").isin(needed)))
        report_days = spark.createDataFrame([(day,) for day in affected], "report_date date")
        fresh = comparison_exact(items, affected[0], affected[-1], report_days=report_days)
        _replace_days(fresh.select(*COMPARISON_SCHEMA.names), comparison_path, "report_date")
    if latest > merged:
        spark.createDataFrame([(latest,)], "batch long").coalesce(1).write.mode("append").parquet(merged_path)
    return read_comparison(spark, comparison_path)


def _replace_days(rows: DataFrame, path: str, day: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def streaming_message_outbox(
    spark: SparkSession,
    source_path: str,
    root: str,
    checkpoint: str,
    outbox_path: str,
    channel: str,
    fallback_text: str = DEFAULT_FALLBACK_TEXT,
    project_breakdown: bool = False,
    thread_details: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """As billing rows stream in, re-issue the messages of every report day whose data changed.

    Each micro-batch merges into the stored comparison, renders the messages of
    the affected report days from it and replaces those days in the outbox.
    Returns the outbox.
    """
    from costlens.plans.messages import report_messages
    from costlens.sources.outbox import read_outbox

    stream = billing_stream(spark, source_path, fmt, max_files_per_trigger)
    comparison_path = store_paths(root)[1]

    def batch(df: DataFrame, batch_id: int) -> None:
        affected = merge_batch(spark, nested_projection(df), batch_id, root)
        if not affected:
            return
        days = spark.createDataFrame([(d,) for d in affected], "report_date date")
        stored = read_comparison(spark, comparison_path, exact=True).where(F.col("report_date").isin(affected))
        lines = report_lines_exact(stored)
        write_outbox(report_messages(lines, days, channel, fallback_text, project_breakdown, thread_details), outbox_path)

    run_until_caught_up(stream, batch, checkpoint)
    return read_outbox(spark, outbox_path).select("report_date", "seq", "parent_seq", "channel", "payload")
