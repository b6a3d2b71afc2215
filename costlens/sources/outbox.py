"""The message outbox: a durable table of report messages, partitioned by report day.

Writes use dynamic partition overwrite, so writing a day replaces exactly that
day's rows (a rerun never duplicates messages) and leaves every other day as it
was. A failed write raises; nothing reports success without the data landing.
Posting code reads a day's rows in ``seq`` order: the summary first, then its
replies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("parent_seq", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("report_date", T.DateType()),
    ]
)


def write_outbox(messages: DataFrame, path: str, partition_by: Sequence[str] = ("report_date",)) -> None:
    """Replace the outbox partitions that ``messages`` covers with its rows.

    Messages are few per day, so each day's partition is written as one file
    sorted by ``seq``.
    """
    parts = list(partition_by)
    (
        messages.repartition(*parts)
        .sortWithinPartitions(*parts, "seq")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_outbox(spark: SparkSession, path: str, schema: T.StructType = OUTBOX_SCHEMA) -> DataFrame:
    """The outbox as it stands, with partition columns typed by ``schema``."""
    return spark.read.schema(schema).parquet(path)


def message_outbox_upsert(spark: SparkSession, writes: Sequence[DataFrame], path: str) -> DataFrame:
    """Apply a sequence of message writes to the outbox, one after another, and read it back."""
    for messages in writes:
        write_outbox(messages, path)
    return read_outbox(spark, path).select("report_date", "seq", "parent_seq", "channel", "payload")
