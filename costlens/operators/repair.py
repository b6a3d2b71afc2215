"""Mending the raw export before reports are made from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.sources.tables import materialize

USABLE = "usable"


def mend_rows(billing: DataFrame, catalog: DataFrame) -> DataFrame:
    """The export with each row once, lost project ids restored and one text for each SKU, plus a ``reason``.

    Rows equal in every column were delivered again. A missing project id comes
    from rows with the same project number, if these agree on one id. ``reason``
    is ``usable``, or says what a row lacks that a report needs.
    """
    rows = billing.distinct()
    known = billing.where("project.number is not null and project.id is not null").groupBy(F.col("project.number").alias("_number"))
    known = known.agg(F.min("project.id").alias("_id"), F.max("project.id").alias("_other")).where("_id = _other").drop("_other")
    listed = catalog.select(F.col("sku_id").alias("_sku"), F.col("sku_description").alias("_text"))
    joined = rows.join(known, F.col("project.number") == F.col("_number"), "left").join(listed, F.col("sku.id") == F.col("_sku"), "left")
    text = F.when(F.col("_sku").isNull(), F.col("sku.description")).otherwise(F.col("_text"))
    mended = joined.withColumns({
        "project": F.col("project").withField("id", F.coalesce("project.id", "_id")), "sku": F.col("sku").withField("description", text),
    })
    no_sku, no_cost = F.col("sku.description").isNull(), F.col("cost").isNull()
    reason = F.when(no_sku & no_cost, "no SKU and no cost").when(no_sku, "no SKU").when(no_cost, "no cost").otherwise(USABLE)
    return mended.select(*billing.columns).withColumn("reason", reason)


def repair_export(billing: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Write the mended export to two tables in ``folder``, which must not hold them yet, and return all its rows.

    ``billing_export.parquet`` has the usable rows in the columns of the export,
    so ``folder`` serves every report job as its tables folder.
    ``quarantine.parquet`` has the other rows, each with its ``reason``.
    """
    spark, mended = billing.sparkSession, materialize(mend_rows(billing, catalog))
    usable, quarantine = f"{folder}/billing_export.parquet", f"{folder}/quarantine.parquet"
    mended.where(F.col("reason") == USABLE).drop("reason").write.parquet(usable)
    mended.where(F.col("reason") != USABLE).write.parquet(quarantine)
    return spark.read.parquet(usable).withColumn("reason", F.lit(USABLE)).unionByName(spark.read.parquet(quarantine))
