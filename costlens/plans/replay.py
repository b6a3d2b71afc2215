"""Replaying the daily scheduled run over a range of run dates.

Each run D sees only rows exported before D at 09:00 UTC, exactly as the
scheduled run would have. Runs are recorded in a log once their comparison is
in the history table, so a replay stopped part way resumes at the first
unfinished date and never repeats a recorded run. Consecutive runs are computed
together in chunks (one Spark job per chunk): a run's result depends only on
its own cutoff, so computing several at once gives the same rows as one at a
time, with far fewer scans of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.config import DEFAULT_LAG_DAYS
from costlens.operators.compare import comparison_exact, run_date_to_report_day, to_output
from costlens.sources.tables import read_parquet_or_empty

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("project_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("cost", T.DecimalType(38, 15)),
        T.StructField("baseline_cost", T.DecimalType(38, 15)),
        T.StructField("delta_pct", T.LongType()),
        T.StructField("report_date", T.DateType()),
    ]
)


def _paths(root: str) -> tuple[str, str]:
    root = root.rstrip("/")
    return f"{root}/history", f"{root}/finished_runs"


def finished_runs(spark: SparkSession, root: str) -> set[dt.date]:
    """Run dates already recorded (one small row per run)."""
    log = read_parquet_or_empty(spark, _paths(root)[1], "run_date date")
    return {r["run_date"] for r in log.collect()}


def daily_run_replay(
    spark: SparkSession,
    billing_items: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    root: str,
    chunk_days: int = 31,
    lag_days: int = DEFAULT_LAG_DAYS,
) -> DataFrame:
    """Replay the scheduled runs of [first_run, last_run] in date order and return the history.

    ``billing_items`` is the flattened billing table with ``export_time`` kept.
    """
    history_path, log_path = _paths(root)
    done = finished_runs(spark, root)
    all_runs = [first_run + dt.timedelta(days=i) for i in range((last_run - first_run).days + 1)]
    pending = [d for d in all_runs if d not in done]
    if pending:
        # Resume at the first unfinished run; later runs follow in order.
        pending = all_runs[all_runs.index(pending[0]):]
        pending = [d for d in pending if d not in done]
    for start in range(0, len(pending), chunk_days):
        chunk = pending[start:start + chunk_days]
        rows = comparison_exact(
            billing_items,
            run_date_to_report_day(chunk[0], lag_days),
            run_date_to_report_day(chunk[-1], lag_days),
            report_days=spark.createDataFrame(
                [(run_date_to_report_day(d, lag_days),) for d in chunk], "report_date date"
            ),
            as_of_run=True,
            lag_days=lag_days,
        ).select("project_id", "sku", "cost", "baseline_cost", "delta_pct", "report_date")
        # Replacing the chunk's day partitions keeps a run interrupted before its
        # log entry from leaving duplicate rows when it is redone.
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_date")
            .parquet(history_path)
        )
        spark.createDataFrame([(d,) for d in chunk], "run_date date").write.mode("append").parquet(log_path)
    history = read_parquet_or_empty(spark, history_path, HISTORY_SCHEMA)
    first_day = run_date_to_report_day(first_run, lag_days)
    last_day = run_date_to_report_day(last_run, lag_days)
    return to_output(
        history.where(F.col("report_date").between(F.lit(first_day), F.lit(last_day))).select(
            "report_date", "project_id", "sku", "cost", "baseline_cost", "delta_pct"
        )
    )
