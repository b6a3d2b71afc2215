"""Rankings and top-n cuts of the report.

Every ranking is an explicit ``rank`` column computed with ``row_number`` over
a window partitioned by the report day (and project, where the ranking is per
project), so rank order never depends on how rows happen to be stored.
Filtering ``rank <= n`` right after the window lets Spark apply a per-group
limit (``WindowGroupLimit``) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.config import MAX_TABLE_ROWS, OVERALL_LABEL, TOTAL_LABEL
from costlens.operators.rollup import join_null_safe
from costlens.sources.tables import materialize


def sequence_rank(df: DataFrame, group: str, within: list[F.Column], name: str = "rank") -> DataFrame:
    """Consecutive ranks over a whole relation ordered by ``group`` (NULL first), then ``within``.

    A window without partitioning would pull every row into one task. Instead
    rows are numbered inside each group in parallel, and each group's offset is
    the running count of the groups before it, taken over the small table of
    per-group counts.
    """
    numbered = df.withColumn("_in_group", F.row_number().over(Window.partitionBy(group).orderBy(*within)))
    counts = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(group).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = join_null_safe(numbered, offsets, [group])
    return ranked.withColumn(name, (F.col("_offset") + F.col("_in_group")).cast("long")).drop("_in_group", "_offset")


def comparison_order(comparison: DataFrame) -> DataFrame:
    """Comparison rows of one day in report order, numbered from 1.

    Project ascending by code point with NULL first, then cost descending with
    NULL last, then SKU ascending with NULL first.
    """
    return sequence_rank(
        materialize(comparison), "project_id", [F.col("cost").desc_nulls_last(), F.col("sku").asc_nulls_first()]
    )


def sku_ranking(by_sku: DataFrame) -> DataFrame:
    """SKU labels per report day by cost, costliest first.

    Ties go to the label whose first line comes earlier in comparison order,
    then to the smaller label.
    """
    w = Window.partitionBy("report_date").orderBy(
        F.col("cost").desc(), F.col("first_seen").asc(), F.col("sku_label").asc()
    )
    return by_sku.withColumn("rank", F.row_number().over(w).cast("long"))


def project_ranking(by_project: DataFrame) -> DataFrame:
    """Projects per report day by cost, costliest first; ties by project id, NULL first."""
    w = Window.partitionBy("report_date").orderBy(F.col("cost").desc(), F.col("project_id").asc_nulls_first())
    return by_project.withColumn("rank", F.row_number().over(w).cast("long"))


def project_sku_ranking(lines: DataFrame) -> DataFrame:
    """Report lines per report day and project by cost, costliest first; ties by SKU, NULL first."""
    w = Window.partitionBy("report_date", "project_id").orderBy(F.col("cost").desc(), F.col("sku").asc_nulls_first())
    return lines.withColumn("rank", F.row_number().over(w).cast("long"))


def top_n_with_total(ranked_skus: DataFrame, overall: DataFrame, n: int = MAX_TABLE_ROWS) -> DataFrame:
    """The n costliest SKU labels of each day plus an OVERALL row covering all labels."""
    top = ranked_skus.where(F.col("rank") <= n).select("report_date", "rank", "sku_label", "cost", "delta_pct")
    total = overall.select(
        "report_date",
        F.lit(None).cast("long").alias("rank"),
        F.lit(OVERALL_LABEL).alias("sku_label"),
        "cost",
        "delta_pct",
    )
    return top.unionByName(total)


def top_n_per_project(ranked_lines: DataFrame, by_project: DataFrame, n: int = MAX_TABLE_ROWS) -> DataFrame:
    """The n costliest lines of each project and day plus a TOTAL row covering all its lines."""
    top = ranked_lines.where(F.col("rank") <= n).select(
        "report_date", "project_id", "rank", "sku_label", "cost", "delta_pct"
    )
    total = by_project.select(
        "report_date",
        "project_id",
        F.lit(None).cast("long").alias("rank"),
        F.lit(TOTAL_LABEL).alias("sku_label"),
        "cost",
        "delta_pct",
    )
    return top.unionByName(total)


def biggest_line_changes(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k report lines of each day whose cost moved most from the baseline, either way."""
    change = F.col("cost") - F.coalesce(F.col("baseline_cost"), F.lit(0))
    w = Window.partitionBy("report_date").orderBy(
        F.abs(F.col("change")).desc(), F.col("project_id").asc_nulls_first(), F.col("sku").asc_nulls_first()
    )
    return (
        lines.withColumn("change", change)
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("report_date", "rank", "project_id", "sku", "cost", "baseline_cost", "change")
    )
