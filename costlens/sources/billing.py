"""Reading the billing export and flattening its line items.

The report needs four leaf fields of a billing line: ``project.id``,
``sku.description``, ``usage_start_time`` and ``cost``. Every other column and
struct field is accepted and left unread, so Catalyst prunes it from the scan
(nested column pruning reaches inside the structs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BillingSchemaError(ValueError):
    """The billing source lacks a required field or gives it the wrong type."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)

# The four fields the report reads, with the types each may have.
REQUIRED_FIELDS: tuple[tuple[str, tuple[type, ...]], ...] = (
    ("project.id", (T.StringType,)),
    ("sku.description", (T.StringType,)),
    ("usage_start_time", _TIMESTAMPS),
    ("cost", _NUMERIC),
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("project_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("usage_start_time", T.TimestampType()),
        T.StructField("cost", T.DoubleType()),
    ]
)


def _field_type(schema: T.StructType, path: str) -> T.DataType | None:
    current: T.DataType = schema
    for part in path.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def check_billing_schema(df: DataFrame, fields=REQUIRED_FIELDS) -> None:
    """Fail, naming the field, unless every required field is present with a usable type.

    Runs on the schema alone, before any data is read.
    """
    for path, allowed in fields:
        found = _field_type(df.schema, path)
        if found is None:
            raise BillingSchemaError(f"billing source lacks required field {path}")
        if not isinstance(found, allowed):
            raise BillingSchemaError(f"billing field {path} has type {found.simpleString()}, not a usable type")


def utc_instant(df: DataFrame, name: str) -> Column:
    """A timestamp column as an instant, taking a zone-less timestamp as UTC wall time."""
    dtype = _field_type(df.schema, name)
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
        return F.from_utc_timestamp(c.cast("timestamp"), zone)
    return c


def nested_projection(billing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten a billing line into project_id, sku, usage_start_time and cost.

    ``project_id`` is NULL when the project struct or its id is NULL; the SKU
    text is kept exactly as exported. Every row is kept, repeats included.
    Columns named in ``keep`` (such as ``export_time``) are carried along,
    timestamps as instants.
    """
    check_billing_schema(billing)
    extra = [
        (utc_instant(billing, c) if isinstance(_field_type(billing.schema, c), _TIMESTAMPS) else F.col(c)).alias(c)
        for c in keep
    ]
    return billing.select(
        F.col("project.id").alias("project_id"),
        F.col("sku.description").alias("sku"),
        utc_instant(billing, "usage_start_time").alias("usage_start_time"),
        F.col("cost").cast("double").alias("cost"),
        *extra,
    )


def read_source(spark: SparkSession, source: str, format: str | None = None) -> DataFrame:
    """A catalog table by name, or files at a path (Parquet unless ``format`` says otherwise)."""
    if format is not None or "/" in source or source.endswith(".parquet"):
        return spark.read.format(format or "parquet").load(source)
    return spark.table(source)


def billing_scan(spark: SparkSession, source: str, format: str | None = None) -> DataFrame:
    """Read the configured billing table, check its four fields and return every line flattened."""
    raw = read_source(spark, source, format)
    check_billing_schema(raw)
    return nested_projection(raw)
