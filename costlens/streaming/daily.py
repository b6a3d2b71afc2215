"""Daily sums kept current while billing export rows stream in.

Late rows are the norm in a billing export (a day keeps receiving rows for
weeks), so no watermark may drop them, and streaming aggregation state keyed by
every (day, project, SKU) would grow without bound. The stream therefore keeps
no aggregation state. The daily table itself is the state: one partition per
usage day, one row per (day, project, SKU), each row carrying the id of the last
micro-batch merged into its day. A micro-batch sums its own rows per day, adds
them to the stored rows of just the days it touched, and writes those days anew.
A day has two slots, and its new sums go to the one that does not hold the
latest, as one file. So a write that breaks off leaves the latest sums in place,
and the table never holds more than two versions of a day. A replayed micro-batch (same id and rows, as Spark guarantees after
a restart) finds its id already recorded on a day and leaves that day alone, so
nothing is counted twice, even if the earlier attempt stopped half way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.config import DEFAULT_LAG_DAYS, RUN_HOUR_UTC
from costlens.functions.columns import as_double, day_start, money, usage_date
from costlens.operators.compare import daily_cost_exact
from costlens.sources.billing import check_billing_schema, nested_projection
from costlens.sources.tables import materialize, read_parquet_or_empty

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("project_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("cost", T.DecimalType(38, 15)),
        T.StructField("through_batch", T.LongType()),
        T.StructField("usage_date", T.DateType()),
        T.StructField("slot", T.IntegerType()),
    ]
)

MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("rows_total", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("late_cost", T.DecimalType(38, 15)),
        T.StructField("max_delay_hours", T.LongType()),
        T.StructField("usage_date", T.DateType()),
    ]
)


def billing_stream(
    spark: SparkSession, source_path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The billing export files at ``source_path`` as a stream, in arrival (file) order.

    The schema is taken from the files' footers once, and checked before the
    stream starts.
    """
    schema = spark.read.format(fmt).load(source_path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if not _is_directory(spark, source_path):
        # The file stream source lists a folder or a glob, not a single file:
        # a one-character class turns the file's path into a glob matching only it.
        source_path = source_path[:-1] + "[" + source_path[-1] + "]"
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source_path)
    check_billing_schema(stream)
    return stream


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def run_until_caught_up(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now through ``batch_fn``, then stop.

    Progress lives in ``checkpoint``; a later call resumes after the last
    committed micro-batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query failed: {failure}")


def merge_into_daily(items: DataFrame, batch_id: int, table_path: str) -> list:
    """Add one micro-batch of flattened billing rows to the daily table; returns the days it touched.

    The batch's daily sums are materialised first (they are small), so reading
    the touched days and rewriting them is not one plan reading and overwriting
    the same files.
    """
    spark = items.sparkSession
    partial = materialize(daily_cost_exact(items), required=True)
    # The days a batch touches are bounded by the calendar, so collecting them is small.
    touched = sorted(r["usage_date"] for r in partial.select("usage_date").distinct().collect())
    if not touched:
        return []
    stored = read_daily(spark, table_path).where(F.col("usage_date").isin(touched))
    # Days where this batch is already recorded were merged by an earlier attempt.
    versions = {r["usage_date"]: r for r in stored.groupBy("usage_date").agg(F.max("through_batch").alias("batch"), F.max("slot").alias("slot")).collect()}
    pending = [d for d in touched if d not in versions or versions[d]["batch"] < batch_id]
    if pending:
        merged = (
            stored.where(F.col("usage_date").isin(pending))
            .select("usage_date", "project_id", "sku", "cost")
            .unionByName(partial.where(F.col("usage_date").isin(pending)))
            .groupBy("usage_date", "project_id", "sku")
            .agg(F.sum("cost").alias("cost"))
            .withColumn("through_batch", F.lit(batch_id).cast("long"))
        )
        free = [(d, 1 - versions[d]["slot"] if d in versions else 0) for d in pending]
        slots = F.broadcast(spark.createDataFrame(free, "usage_date date, slot int"))
        (
            merged.join(slots, "usage_date")
            .select(*DAILY_SCHEMA.names)
            .repartition("usage_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("usage_date", "slot")
            .parquet(table_path)
        )
    return touched


def read_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of each day."""
    table = read_parquet_or_empty(spark, table_path, DAILY_SCHEMA)
    latest = table.groupBy("usage_date").agg(F.max("through_batch").alias("through_batch"))
    return table.join(F.broadcast(latest), ["usage_date", "through_batch"]).select(*DAILY_SCHEMA.names)


def read_daily_cost(spark: SparkSession, table_path: str, exact: bool = False) -> DataFrame:
    """Daily cost per (usage_date, project_id, sku) as the daily table holds it."""
    daily = read_daily(spark, table_path).select("usage_date", "project_id", "sku", "cost")
    return daily if exact else daily.withColumn("cost", as_double("cost"))


def incremental_daily_cost(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the daily cost table up to date with every export file landed so far."""
    stream = billing_stream(spark, source_path, fmt, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_into_daily(nested_projection(df), batch_id, table_path)

    run_until_caught_up(stream, batch, checkpoint)
    return read_daily_cost(spark, table_path)


def late_row_monitor(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    lag_days: int = DEFAULT_LAG_DAYS,
) -> DataFrame:
    """Per usage day, rows and cost that landed after the day's scheduled report run.

    A streaming aggregation keyed by usage day (state grows by one small row per
    calendar day, and is checkpointed); each micro-batch replaces the monitor
    table's partitions of the days it brought rows for, and no others.
    """
    stream = billing_stream(spark, source_path, fmt, max_files_per_trigger)
    rows = nested_projection(stream, keep=("export_time",)).withColumn("usage_date", usage_date("usage_start_time"))
    cutoff = day_start("usage_date", lag_days * 24 + RUN_HOUR_UTC)
    late = F.col("export_time") >= cutoff
    delay_hours = F.floor((F.unix_micros("export_time") - F.unix_micros(cutoff)) / F.lit(3_600_000_000))
    counts = (
        rows.where(F.col("usage_date").isNotNull())
        .groupBy("usage_date")
        .agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.count(F.when(late, F.lit(1))).alias("late_rows"),
            F.sum(F.when(late, money("cost"))).alias("late_cost"),
            F.max(F.when(late, delay_hours)).alias("max_delay_hours"),
        )
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("usage_date")
            .parquet(table_path)
        )

    run_until_caught_up(counts, batch, checkpoint, output_mode="update")
    return read_parquet_or_empty(spark, table_path, MONITOR_SCHEMA).select(
        "usage_date",
        F.col("rows_total").cast("long"),
        F.col("late_rows").cast("long"),
        F.coalesce(as_double("late_cost"), F.lit(0.0)).alias("late_cost"),
        F.col("max_delay_hours").cast("long"),
    )
