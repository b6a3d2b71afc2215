"""What several corpus operators share: words, folders for intermediate tables, broadcasts of checked size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = "_row_key"
SPACES = "[\\x20\\x09-\\x0D]+"

_temporary: ContextVar[str | None] = ContextVar("temporary", default=None)


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under the checkpoint folder, which every executor reaches."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, kept as Parquet in the shared folder and read back."""
    folder = _temporary.get()
    path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder else shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate tables that operators write inside this block when it ends.

    Results are computed when they are used, so write them elsewhere before that.
    Blocks may be nested.
    """
    path = shared_folder(spark, "temporary")
    outer = _temporary.set(path)
    try:
        yield
    finally:
        _temporary.reset(outer)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` written with a number of its own for each row, for tables whose ids may be missing or repeated."""
    return written(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")


def join_hint(df: DataFrame, most_rows: int) -> str:
    """How to join ``df``: broadcast if it has at most ``most_rows`` rows, else shuffled.

    Left to itself Spark goes by the size of the files below, which says little
    about compressed or exploded rows. ``df`` is counted, so it should be a
    written table.
    """
    return "broadcast" if df.limit(most_rows + 1).count() <= most_rows else "merge"


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``most_rows`` rows; else Spark shuffles it."""
    return df.hint(join_hint(df, most_rows))
