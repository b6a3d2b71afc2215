"""Fixed-width text tables, laid out on the executors.

A table is one grouped aggregation over its ranked rows: the same pass takes
each column's width over *all* rows (hidden rows widen columns, the footer
never does) and collects the first ``n`` rows with their rank, so no group
ever holds more than ``n`` rows in memory. The lines are then padded and joined
with array functions. Groups that must exist even without rows (a report day
with no usage still posts its table) come from a ``groups`` DataFrame.

Layout: header cells padded right and joined by two spaces (the last header is
padded too); a rule of dashes as wide as the columns and gaps; the rows, first
cell padded right, others padded left; then, with a footer, the rule again and
the footer cells. Padding never cuts a longer cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.config import MAX_TABLE_ROWS, OVERALL_LABEL, PROJECT_HEADERS, SKU_HEADERS, TOTAL_LABEL
from costlens.functions.columns import cost_text, delta_text, project_text
from costlens.operators.ranking import project_ranking, project_sku_ranking, sku_ranking
from costlens.operators.rollup import (
    join_null_safe,
    overall_total_exact,
    project_rollup_exact,
    sku_rollup_exact,
)

GAP = "  "


def _pad(cell: Column, width: Column, left_align: bool) -> Column:
    target = F.greatest(width, F.length(cell))
    return F.rpad(cell, target, " ") if left_align else F.lpad(cell, target, " ")


def column_widths_of(
    rows: DataFrame, keys: Sequence[str], headers: Sequence[str], cells: Sequence[str], groups: DataFrame | None = None
) -> DataFrame:
    """Per group, the printed width of each column: the longest of header and all cells."""
    agg = rows.groupBy(*keys).agg(*[F.max(F.length(c)).alias(f"_w{i}") for i, c in enumerate(cells)])
    if groups is not None:
        agg = join_null_safe(groups.select(*keys).distinct(), agg, list(keys), "left")
    return agg.select(
        *keys,
        *[F.greatest(F.lit(len(h)), F.coalesce(F.col(f"_w{i}"), F.lit(0))).cast("long").alias(f"w{i}")
          for i, h in enumerate(headers)],
    )


def text_table(
    rows: DataFrame,
    keys: Sequence[str],
    headers: Sequence[str],
    cells: Sequence[str],
    footer: DataFrame | None = None,
    footer_cells: Sequence[str] = (),
    groups: DataFrame | None = None,
    n: int = MAX_TABLE_ROWS,
    rank: str = "rank",
) -> DataFrame:
    """Lay out ranked rows as one text table per group of ``keys``.

    ``rows`` holds the keys, a ``rank`` column and one string column per header
    (two or more). ``footer`` holds the keys and two or three footer cells
    (label, cost and, optionally, delta). ``groups`` lists groups to produce
    even when they have no rows. Returns the keys and ``text``.
    """
    if len(headers) < 2 or len(headers) != len(cells):
        raise ValueError("a table needs two or more columns, one cell column per header")
    if footer is not None and len(footer_cells) not in (2, 3):
        raise ValueError("a footer has two or three cells")
    keys = list(keys)
    agg = rows.groupBy(*keys).agg(
        *[F.max(F.length(c)).alias(f"_w{i}") for i, c in enumerate(cells)],
        F.collect_list(
            F.when(F.col(rank) <= n, F.struct(F.col(rank).alias("r"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(cells)]))
        ).alias("_rows"),
    )
    frame = agg
    if groups is not None:
        frame = join_null_safe(groups.select(*keys).distinct(), agg, keys, "left")
    if footer is not None:
        frame = join_null_safe(
            frame, footer.select(*keys, *[F.col(c).alias(f"_f{i}") for i, c in enumerate(footer_cells)]), keys, "full"
        )
    widths = [F.greatest(F.lit(len(h)), F.coalesce(F.col(f"_w{i}"), F.lit(0))) for i, h in enumerate(headers)]
    header_line = F.concat_ws(GAP, *[F.rpad(F.lit(h), w, " ") for h, w in zip(headers, widths)])
    rule = F.repeat(F.lit("-"), sum(widths[1:], widths[0]) + F.lit(len(GAP) * (len(headers) - 1)))

    def body_line(x: Column) -> Column:
        return F.concat_ws(GAP, *[_pad(x[f"c{i}"], w, i == 0) for i, w in enumerate(widths)])

    body = F.transform(F.array_sort(F.coalesce(F.col("_rows"), F.array())), body_line)
    parts = [F.array(header_line, rule), body]
    if footer is not None:
        footer_line = F.concat_ws(GAP, *[_pad(F.col(f"_f{i}"), widths[i], i == 0) for i in range(len(footer_cells))])
        parts.append(F.array(rule, footer_line))
    return frame.select(*keys, F.array_join(F.concat(*parts), "\n").alias("text"))


def sku_table_rows(lines: DataFrame) -> DataFrame:
    """Ranked SKU rows of each report day with their printed cells."""
    ranked = sku_ranking(sku_rollup_exact(lines))
    return ranked.select(
        "report_date", "rank", "sku_label", cost_text("cost").alias("cost_text"), delta_text("delta_pct").alias("delta_text")
    )


def column_widths(lines: DataFrame, report_days: DataFrame) -> DataFrame:
    """Per report day, widths of the SKU table's columns over all its rows, footer excluded."""
    widths = column_widths_of(
        sku_table_rows(lines), ["report_date"], SKU_HEADERS, ["sku_label", "cost_text", "delta_text"], report_days
    )
    return widths.select("report_date", F.col("w0").alias("w_label"), F.col("w1").alias("w_cost"), F.col("w2").alias("w_delta"))


def sku_table(lines: DataFrame, report_days: DataFrame, n: int = MAX_TABLE_ROWS) -> DataFrame:
    """Per report day, the summary SKU table with its OVERALL footer."""
    overall = overall_total_exact(lines, report_days).select(
        "report_date",
        F.lit(OVERALL_LABEL).alias("label"),
        cost_text("cost").alias("cost_text"),
        delta_text("delta_pct").alias("delta_text"),
    )
    return text_table(
        sku_table_rows(lines),
        ["report_date"],
        SKU_HEADERS,
        ["sku_label", "cost_text", "delta_text"],
        footer=overall,
        footer_cells=["label", "cost_text", "delta_text"],
        n=n,
    )


def project_table(lines: DataFrame, report_days: DataFrame, n: int = MAX_TABLE_ROWS) -> DataFrame:
    """Per report day, the project totals table of the summary: no closing rule, no footer."""
    ranked = project_ranking(project_rollup_exact(lines)).select(
        "report_date",
        "rank",
        project_text("project_id").alias("project"),
        cost_text("cost").alias("cost_text"),
        delta_text("delta_pct").alias("delta_text"),
    )
    return text_table(
        ranked, ["report_date"], PROJECT_HEADERS, ["project", "cost_text", "delta_text"], groups=report_days, n=n
    )


def detail_rows_ranked(lines: DataFrame) -> DataFrame:
    """Each report line with its rank inside its project and its printed cells (line delta rule)."""
    return project_sku_ranking(lines).select(
        "report_date",
        "project_id",
        "rank",
        "sku_label",
        cost_text("cost").alias("cost_text"),
        delta_text("delta_pct").alias("delta_text"),
    )


def project_detail_rows(lines: DataFrame) -> DataFrame:
    """Per report day and project, all printed detail rows in rank order, as an array.

    The array holds one entry per SKU the project was billed for that day; it is
    sorted by the rank collected with each entry, since ``collect_list`` keeps no order.
    """
    collected = detail_rows_ranked(lines).groupBy("report_date", "project_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "sku_label", "cost_text", "delta_text"))).alias("_rows")
    )
    return collected.select(
        "report_date",
        "project_id",
        F.transform(
            "_rows",
            lambda x: F.struct(
                x["sku_label"].alias("sku_label"), x["cost_text"].alias("cost_text"), x["delta_text"].alias("delta_text")
            ),
        ).alias("rows"),
    )


def project_detail_tables(lines: DataFrame, n: int = MAX_TABLE_ROWS) -> DataFrame:
    """Per report day and project, the detail table of its reply, with a TOTAL footer (total rule)."""
    totals = project_rollup_exact(lines).select(
        "report_date",
        "project_id",
        F.lit(TOTAL_LABEL).alias("label"),
        cost_text("cost").alias("cost_text"),
        delta_text("delta_pct").alias("delta_text"),
    )
    return text_table(
        detail_rows_ranked(lines),
        ["report_date", "project_id"],
        SKU_HEADERS,
        ["sku_label", "cost_text", "delta_text"],
        footer=totals,
        footer_cells=["label", "cost_text", "delta_text"],
        n=n,
    )
