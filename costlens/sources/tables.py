"""Reading tables this library maintains, which may not exist before their first write."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or an empty frame if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def materialize(df: DataFrame, required: bool = False) -> DataFrame:
    """Compute an intermediate result once and cut its lineage, when branches reuse it.

    The report lines feed the SKU table, its footer, the project table and every
    reply; without this each branch would scan and aggregate the billing table
    again. The lines are written with ``checkpoint()`` to the session's
    checkpoint folder (``spark.checkpoint.dir``), which survives lost executors.
    Without a checkpoint folder the plan is returned unchanged, unless the
    caller ``required`` the cut (to rewrite files it read), which then fails.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    if required:
        raise ValueError("this job needs spark.checkpoint.dir (a shared folder) to be set")
    return df
