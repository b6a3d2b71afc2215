"""Ready-to-run jobs: one function per report query, over a folder of tables.

Each job takes a SparkSession and the folder holding the billing export
(``billing_export.parquet``) and its companion tables (``sku_catalog.parquet``,
``report_requests.parquet``), and returns a DataFrame. Run dates default to what
the data supports: single-day jobs report on the latest usage day in the table
(run date = that day + 2), and range jobs cover every usage day in it.

Jobs that keep state (outbox, streams, stored comparison, replay history)
write under ``work_dir``, which defaults to a fresh folder inside the
session's ``spark.checkpoint.dir``, the shared folder the cluster names for
durable intermediate data.

Beside several jobs is a SQL statement stating the same result for DuckDB over
the same tables registered as views under their file names; the tests compare
the jobs with them. Like the jobs, the statements take their dates from the
data: the latest usage day, or every usage day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_FALLBACK_TEXT, DEFAULT_LAG_DAYS
from costlens.functions import columns as C
from costlens.operators import approx, audit, compare, models, ranking, rollup
from costlens.plans import messages, render, replay
from costlens.sources import billing as billing_source
from costlens.sources import outbox
from costlens.streaming import comparison as stream_comparison
from costlens.streaming import daily as stream_daily
from costlens.streaming import day_store

DEFAULT_CHANNEL = "C0COSTREPORT"
LAG = DEFAULT_LAG_DAYS


# ---------------------------------------------------------------- inputs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(tables_dir, "billing_export"))
    billing_source.check_billing_schema(raw)
    return raw


def items(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return billing_source.nested_projection(billing(spark, tables_dir), keep=keep)


def usage_span(items_df: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last UTC usage day in the table (one small aggregate)."""
    row = items_df.agg(
        C.usage_date(F.min("usage_start_time")).alias("lo"), C.usage_date(F.max("usage_start_time")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def latest_run_date(items_df: DataFrame) -> dt.date:
    span = usage_span(items_df)
    last = span[1] if span else dt.date.today() - dt.timedelta(days=LAG)
    return last + dt.timedelta(days=LAG)


def run_range(
    items_df: DataFrame, first_run: dt.date | None = None, last_run: dt.date | None = None
) -> tuple[dt.date, dt.date]:
    """The run dates asked for; one left out is taken from the table's first or last usage day."""
    if first_run and last_run:
        return first_run, last_run
    span = usage_span(items_df) or (dt.date.today() - dt.timedelta(days=LAG),) * 2
    return first_run or span[0] + dt.timedelta(days=LAG), last_run or span[1] + dt.timedelta(days=LAG)


def report_range(
    items_df: DataFrame, first_run: dt.date | None = None, last_run: dt.date | None = None
) -> tuple[dt.date, dt.date]:
    """The report days of ``run_range``."""
    first, last = run_range(items_df, first_run, last_run)
    return first - dt.timedelta(days=LAG), last - dt.timedelta(days=LAG)


def work_folder(spark: SparkSession, name: str, work_dir: str | None = None) -> str:
    """Where a stateful job keeps its state.

    Under ``work_dir`` it is the same folder each time, so a later call carries
    on. Without one it is a new folder under the session's checkpoint folder.
    """
    if work_dir:
        return f"{work_dir.rstrip('/')}/{name}"
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir (a shared folder) or pass work_dir")
    return f"{base.rstrip('/')}/costlens/{name}-{uuid.uuid4().hex}"


def _lines_and_days(items_df: DataFrame, first_run: dt.date, last_run: dt.date):
    return messages.report_inputs(items_df, first_run, last_run, LAG)


def _report_day(run_date: dt.date) -> dt.date:
    return run_date - dt.timedelta(days=LAG)


# ------------------------------------------------------------ reference SQL

# Shared DuckDB prelude: flattened lines with their UTC day and exact money.
ITEMS_SQL = """items AS (
  SELECT project.id AS project_id, sku.description AS sku, usage_start_time, export_time, cost,
         CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date,
         CAST(cost AS DECIMAL(28,9)) AS money
  FROM billing_export)"""

SPAN_SQL = """span AS (SELECT min(usage_date) AS first_day, max(usage_date) AS last_day FROM items)"""

DAILY_SQL = """daily AS (
  SELECT usage_date, project_id, sku, sum(money) AS cost
  FROM items WHERE usage_date IS NOT NULL GROUP BY usage_date, project_id, sku)"""

# The comparison as a self-join of daily sums, for report days in [first_day, last_day].
COMPARISON_SQL = """cmp AS (
  SELECT a.usage_date AS report_date, a.project_id, a.sku, a.cost, b.cost AS baseline_cost,
         CASE WHEN b.cost IS NULL OR b.cost = 0 OR a.cost IS NULL THEN NULL
              ELSE CAST(round((CAST(a.cost AS DOUBLE) - CAST(b.cost AS DOUBLE)) / CAST(b.cost AS DOUBLE) * 100) AS BIGINT)
         END AS delta_pct
  FROM daily a
  LEFT JOIN daily b ON a.project_id = b.project_id AND a.sku = b.sku AND b.usage_date = a.usage_date - 1
  WHERE a.usage_date BETWEEN (SELECT first_day FROM bounds) AND (SELECT last_day FROM bounds))"""

LINES_SQL = """lines AS (
  SELECT *, coalesce(substring(sku, 1, 45), 'None') AS sku_label FROM cmp WHERE cost <> 0)"""


def _total_delta(c: str, b: str) -> str:
    return (
        f"CASE WHEN {b} > 0 THEN CAST(round_even((CAST({c} AS DOUBLE) - CAST({b} AS DOUBLE)) / CAST({b} AS DOUBLE) * 100, 0) AS BIGINT) END"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Bounds: the latest usage day, or the whole span.
LATEST_BOUNDS_SQL = """bounds AS (SELECT last_day AS first_day, last_day FROM span)"""
ALL_BOUNDS_SQL = """bounds AS (SELECT first_day, last_day FROM span)"""


def _latest(*ctes: str) -> str:
    return _with(ITEMS_SQL, SPAN_SQL, LATEST_BOUNDS_SQL, DAILY_SQL, *ctes)


def _history(*ctes: str) -> str:
    return _with(ITEMS_SQL, SPAN_SQL, ALL_BOUNDS_SQL, DAILY_SQL, *ctes)


# ------------------------------------------------------------------ scans


def billing_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every billing line flattened to project_id, sku, usage_start_time and cost, schema checked first."""
    return billing_source.billing_scan(spark, table_path(tables_dir, "billing_export"))


BILLING_SCAN_SQL = """SELECT project.id AS project_id, sku.description AS sku, usage_start_time, CAST(cost AS DOUBLE) AS cost
FROM billing_export"""


def nested_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested project and SKU fields flattened into plain columns, every row kept."""
    return items(spark, tables_dir)


NESTED_PROJECTION_SQL = BILLING_SCAN_SQL


def two_day_filter_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Lines of the latest run date's report day and baseline day."""
    it = items(spark, tables_dir)
    return compare.two_day_filter(it, run_date or latest_run_date(it), LAG)


TWO_DAY_FILTER_SQL = _latest() + """SELECT project_id, sku, usage_start_time, CAST(cost AS DOUBLE) AS cost FROM items
WHERE usage_date BETWEEN (SELECT last_day - 1 FROM span) AND (SELECT last_day FROM span)"""


def usage_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's UTC usage day."""
    raw = billing(spark, tables_dir)
    return raw.select(
        billing_source.utc_instant(raw, "usage_start_time").alias("usage_start_time")
    ).select("usage_start_time", C.usage_date("usage_start_time").alias("usage_date"))


USAGE_DATE_SQL = _with(ITEMS_SQL) + "SELECT usage_start_time, usage_date FROM items"


def report_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report day and baseline day of every requested run date."""
    reqs = spark.read.parquet(table_path(tables_dir, "report_requests"))
    report, baseline = C.report_dates("run_date", LAG)
    return reqs.select("run_date").distinct().select("run_date", report.alias("report_date"), baseline.alias("baseline_date"))


REPORT_DATES_SQL = """SELECT DISTINCT run_date, CAST(run_date - 2 AS DATE) AS report_date, CAST(run_date - 3 AS DATE) AS baseline_date
FROM report_requests"""


# ------------------------------------------------------------ comparison


def daily_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per usage day, project and SKU over the whole table."""
    return compare.daily_cost(items(spark, tables_dir))


DAILY_COST_SQL = _with(ITEMS_SQL, DAILY_SQL) + "SELECT usage_date, project_id, sku, CAST(cost AS DOUBLE) AS cost FROM daily"


def day_slice_job(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Daily cost rows of one day (the latest usage day by default)."""
    it = items(spark, tables_dir)
    day = day or _report_day(latest_run_date(it))
    return compare.day_slice(compare.daily_cost(compare.usage_window(it, day, day)), day)


DAY_SLICE_SQL = _latest() + """SELECT usage_date, project_id, sku, CAST(cost AS DOUBLE) AS cost FROM daily
WHERE usage_date = (SELECT last_day FROM span)"""


def day_over_day_join_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The comparison of one run date."""
    it = items(spark, tables_dir)
    return compare.day_over_day_join(it, run_date or latest_run_date(it), LAG)


DAY_OVER_DAY_JOIN_SQL = _latest(COMPARISON_SQL) + """SELECT report_date, project_id, sku, CAST(cost AS DOUBLE) AS cost,
  CAST(baseline_cost AS DOUBLE) AS baseline_cost, delta_pct FROM cmp"""


def line_delta_pct_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The line-rule percent change of each comparison line of one run date."""
    return day_over_day_join_job(spark, tables_dir, run_date).select(
        "project_id", "sku", "cost", "baseline_cost", "delta_pct"
    )


LINE_DELTA_PCT_SQL = _latest(COMPARISON_SQL) + """SELECT project_id, sku, CAST(cost AS DOUBLE) AS cost,
  CAST(baseline_cost AS DOUBLE) AS baseline_cost, delta_pct FROM cmp"""


def drop_zero_cost_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Report lines of one run date: nonzero report-day cost, with the printed SKU label."""
    it = items(spark, tables_dir)
    return compare.drop_zero_cost(it, run_date or latest_run_date(it), LAG)


DROP_ZERO_COST_SQL = _latest(COMPARISON_SQL, LINES_SQL) + """SELECT report_date, project_id, sku, sku_label,
  CAST(cost AS DOUBLE) AS cost, CAST(baseline_cost AS DOUBLE) AS baseline_cost, delta_pct FROM lines"""


def baseline_or_zero_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The baseline each report line adds to totals, a missing one counting as zero."""
    lines = drop_zero_cost_job(spark, tables_dir, run_date)
    return lines.select("report_date", "project_id", "sku", C.baseline_or_zero("baseline_cost").cast("double").alias("baseline_total_part"))


BASELINE_OR_ZERO_SQL = _latest(COMPARISON_SQL, LINES_SQL) + """SELECT report_date, project_id, sku,
  CAST(coalesce(baseline_cost, 0) AS DOUBLE) AS baseline_total_part FROM lines"""


def report_series_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """The comparison of every report day in the table, in one job."""
    it = items(spark, tables_dir)
    first, last = report_range(it, first_run, last_run)
    return compare.report_series(it, first, last)


REPORT_SERIES_SQL = _history(COMPARISON_SQL) + """SELECT report_date, project_id, sku, CAST(cost AS DOUBLE) AS cost,
  CAST(baseline_cost AS DOUBLE) AS baseline_cost, delta_pct FROM cmp"""


def comparison_order_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The comparison of one run date numbered in report order."""
    cmp = day_over_day_join_job(spark, tables_dir, run_date)
    return ranking.comparison_order(cmp).select("project_id", "sku", "cost", "baseline_cost", "delta_pct", "rank")


COMPARISON_ORDER_SQL = _latest(COMPARISON_SQL) + """SELECT project_id, sku, CAST(cost AS DOUBLE) AS cost,
  CAST(baseline_cost AS DOUBLE) AS baseline_cost, delta_pct,
  row_number() OVER (ORDER BY project_id ASC NULLS FIRST, cost DESC NULLS LAST, sku ASC NULLS FIRST) AS rank
FROM cmp"""


# ------------------------------------------------------------- rollups


def _history_lines(
    spark: SparkSession, tables_dir: str, first_run: dt.date | None = None, last_run: dt.date | None = None, shared: bool = True
):
    it = items(spark, tables_dir)
    if first_run or last_run:
        return messages.report_inputs(it, *run_range(it, first_run, last_run), LAG, shared=shared)
    return messages.history_inputs(it, LAG, shared)


def sku_rollup_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, totals of each SKU label across projects."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    return compare.to_output(rollup.sku_rollup_exact(lines)).select(
        "report_date", "sku_label", "cost", "baseline_cost", "delta_pct"
    )


SKU_ROLLUP_SQL = _history(COMPARISON_SQL, LINES_SQL) + f"""SELECT report_date, sku_label, CAST(sum(cost) AS DOUBLE) AS cost,
  CAST(sum(coalesce(baseline_cost, 0)) AS DOUBLE) AS baseline_cost,
  {_total_delta('sum(cost)', 'sum(coalesce(baseline_cost, 0))')} AS delta_pct
FROM lines GROUP BY report_date, sku_label"""


def project_rollup_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, totals of each project over its report lines."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    return compare.to_output(rollup.project_rollup_exact(lines)).select(
        "report_date", "project_id", "cost", "baseline_cost", "delta_pct"
    )


PROJECT_ROLLUP_SQL = _history(COMPARISON_SQL, LINES_SQL) + f"""SELECT report_date, project_id, CAST(sum(cost) AS DOUBLE) AS cost,
  CAST(sum(coalesce(baseline_cost, 0)) AS DOUBLE) AS baseline_cost,
  {_total_delta('sum(cost)', 'sum(coalesce(baseline_cost, 0))')} AS delta_pct
FROM lines GROUP BY report_date, project_id"""

def project_cost_share_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, each project's share of the reported cost and of the reported change."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    return rollup.project_cost_share(lines)


PROJECT_COST_SHARE_SQL = _history(COMPARISON_SQL, LINES_SQL, """pr AS (
  SELECT report_date, project_id, sum(cost) AS cost, sum(coalesce(baseline_cost, 0)) AS baseline_cost,
         sum(cost) - sum(coalesce(baseline_cost, 0)) AS change
  FROM lines GROUP BY report_date, project_id)""", """dt AS (
  SELECT report_date, CAST(sum(cost) AS DOUBLE) AS day_cost, CAST(sum(change) AS DOUBLE) AS day_change
  FROM pr GROUP BY report_date)""") + """SELECT p.report_date, p.project_id, CAST(p.cost AS DOUBLE) AS cost,
  CAST(p.baseline_cost AS DOUBLE) AS baseline_cost, CAST(p.change AS DOUBLE) AS change,
  CASE WHEN d.day_cost <> 0 THEN CAST(p.cost AS DOUBLE) / d.day_cost END AS cost_share,
  CASE WHEN d.day_change <> 0 THEN CAST(p.change AS DOUBLE) / d.day_change END AS change_share
FROM pr p JOIN dt d ON p.report_date = d.report_date"""


DAYS_SQL = """days AS (SELECT CAST(d AS DATE) AS report_date
  FROM span, range(span.first_day, span.last_day + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))"""


def overall_total_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, the overall totals of the report, zero without lines."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    return compare.to_output(rollup.overall_total_exact(lines, days))


OVERALL_TOTAL_SQL = _history(COMPARISON_SQL, LINES_SQL, DAYS_SQL, """tot AS (
  SELECT report_date, sum(cost) AS cost, sum(coalesce(baseline_cost, 0)) AS baseline_cost FROM lines GROUP BY report_date)""") + f"""
SELECT d.report_date, CAST(coalesce(t.cost, 0) AS DOUBLE) AS cost, CAST(coalesce(t.baseline_cost, 0) AS DOUBLE) AS baseline_cost,
  {_total_delta('coalesce(t.cost, 0)', 'coalesce(t.baseline_cost, 0)')} AS delta_pct
FROM days d LEFT JOIN tot t ON d.report_date = t.report_date"""


def rollup_delta_pct_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """All three rollups of every report day in one result."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    return compare.to_output(rollup.rollup_levels_exact(lines, days)).select(
        "report_date", "level", "name", "cost", "baseline_cost", "delta_pct"
    )


ROLLUP_DELTA_PCT_SQL = _history(COMPARISON_SQL, LINES_SQL, DAYS_SQL, """lv AS (
  SELECT report_date, 'sku' AS level, sku_label AS name, sum(cost) AS cost, sum(coalesce(baseline_cost, 0)) AS baseline_cost
  FROM lines GROUP BY report_date, sku_label
  UNION ALL
  SELECT report_date, 'project', project_id, sum(cost), sum(coalesce(baseline_cost, 0)) FROM lines GROUP BY report_date, project_id
  UNION ALL
  SELECT d.report_date, 'overall', NULL, coalesce(sum(l.cost), 0), coalesce(sum(coalesce(l.baseline_cost, 0)), 0)
  FROM days d LEFT JOIN lines l ON d.report_date = l.report_date GROUP BY d.report_date)""") + f"""
SELECT report_date, level, name, CAST(cost AS DOUBLE) AS cost, CAST(baseline_cost AS DOUBLE) AS baseline_cost,
  {_total_delta('cost', 'baseline_cost')} AS delta_pct FROM lv"""


# ------------------------------------------------------------- rankings


def sku_ranking_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, SKU labels ranked by cost as the SKU table lists them."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    return compare.to_output(ranking.sku_ranking(rollup.sku_rollup_exact(lines))).select(
        "report_date", "sku_label", "cost", "rank"
    )


SKU_RANKING_SQL = _history(COMPARISON_SQL, LINES_SQL, """firsts AS (
  SELECT report_date, sku_label, sum(cost) AS cost,
         min(struct_pack(p_set := project_id IS NOT NULL, p := project_id, neg := -cost, s_set := sku IS NOT NULL, s := sku)) AS first_seen
  FROM lines GROUP BY report_date, sku_label)""") + """SELECT report_date, sku_label, CAST(cost AS DOUBLE) AS cost,
  row_number() OVER (PARTITION BY report_date ORDER BY cost DESC, first_seen ASC, sku_label ASC) AS rank
FROM firsts"""


def project_ranking_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, projects ranked by cost."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    return compare.to_output(ranking.project_ranking(rollup.project_rollup_exact(lines))).select(
        "report_date", "project_id", "cost", "rank"
    )


PROJECT_RANKING_SQL = _history(COMPARISON_SQL, LINES_SQL) + """SELECT report_date, project_id, CAST(sum(cost) AS DOUBLE) AS cost,
  row_number() OVER (PARTITION BY report_date ORDER BY sum(cost) DESC, project_id ASC NULLS FIRST) AS rank
FROM lines GROUP BY report_date, project_id"""


def project_sku_ranking_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day and project, the report lines ranked by cost."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    return compare.to_output(ranking.project_sku_ranking(lines)).select(
        "report_date", "project_id", "sku", "sku_label", "cost", "delta_pct", "rank"
    )


PROJECT_SKU_RANKING_SQL = _history(COMPARISON_SQL, LINES_SQL) + """SELECT report_date, project_id, sku, sku_label,
  CAST(cost AS DOUBLE) AS cost, delta_pct,
  row_number() OVER (PARTITION BY report_date, project_id ORDER BY cost DESC, sku ASC NULLS FIRST) AS rank
FROM lines"""


def top_n_with_total_job(
    spark: SparkSession, tables_dir: str, n: int = 30,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, the 30 costliest SKU labels plus the OVERALL row."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    ranked = ranking.sku_ranking(rollup.sku_rollup_exact(lines))
    return compare.to_output(ranking.top_n_with_total(ranked, rollup.overall_total_exact(lines, days), n))


TOP_N_WITH_TOTAL_SQL = _history(COMPARISON_SQL, LINES_SQL, DAYS_SQL, """firsts AS (
  SELECT report_date, sku_label, sum(cost) AS cost, sum(coalesce(baseline_cost, 0)) AS baseline_cost,
         min(struct_pack(p_set := project_id IS NOT NULL, p := project_id, neg := -cost, s_set := sku IS NOT NULL, s := sku)) AS first_seen
  FROM lines GROUP BY report_date, sku_label)""", """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY cost DESC, first_seen ASC, sku_label ASC) AS rank FROM firsts)""",
  """tot AS (
  SELECT d.report_date, coalesce(sum(l.cost), 0) AS cost, coalesce(sum(coalesce(l.baseline_cost, 0)), 0) AS baseline_cost
  FROM days d LEFT JOIN lines l ON d.report_date = l.report_date GROUP BY d.report_date)""") + f"""
SELECT report_date, rank, sku_label, CAST(cost AS DOUBLE) AS cost, {_total_delta('cost', 'baseline_cost')} AS delta_pct
FROM ranked WHERE rank <= 30
UNION ALL
SELECT report_date, NULL, 'OVERALL', CAST(cost AS DOUBLE), {_total_delta('cost', 'baseline_cost')} FROM tot"""


def top_n_per_project_job(
    spark: SparkSession, tables_dir: str, n: int = 30,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day and project, the 30 costliest lines plus a TOTAL row."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run)
    return compare.to_output(
        ranking.top_n_per_project(ranking.project_sku_ranking(lines), rollup.project_rollup_exact(lines), n)
    )


TOP_N_PER_PROJECT_SQL = _history(COMPARISON_SQL, LINES_SQL, """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_date, project_id ORDER BY cost DESC, sku ASC NULLS FIRST) AS rank FROM lines)""") + f"""
SELECT report_date, project_id, rank, sku_label, CAST(cost AS DOUBLE) AS cost, delta_pct FROM ranked WHERE rank <= 30
UNION ALL
SELECT report_date, project_id, NULL, 'TOTAL', CAST(sum(cost) AS DOUBLE),
  {_total_delta('sum(cost)', 'sum(coalesce(baseline_cost, 0))')}
FROM lines GROUP BY report_date, project_id"""


def biggest_line_changes_job(
    spark: SparkSession, tables_dir: str, k: int = 10,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, the ten report lines whose cost moved most from the baseline day."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    return compare.to_output(ranking.biggest_line_changes(lines, k), ("cost", "baseline_cost", "change"))


BIGGEST_LINE_CHANGES_SQL = _history(COMPARISON_SQL, LINES_SQL, """ch AS (
  SELECT *, cost - coalesce(baseline_cost, 0) AS change,
    row_number() OVER (PARTITION BY report_date ORDER BY abs(cost - coalesce(baseline_cost, 0)) DESC,
                       project_id ASC NULLS FIRST, sku ASC NULLS FIRST) AS rank
  FROM lines)""") + """SELECT report_date, rank, project_id, sku, CAST(cost AS DOUBLE) AS cost,
  CAST(baseline_cost AS DOUBLE) AS baseline_cost, CAST(change AS DOUBLE) AS change FROM ch WHERE rank <= 10"""


# ------------------------------------------------------------- printing


def cost_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct cost value as the report prints it."""
    costs = billing(spark, tables_dir).select(F.col("cost").cast("double").alias("cost")).where(F.col("cost").isNotNull())
    return costs.distinct().select("cost", C.cost_text("cost").alias("cost_text"))


COST_TEXT_SQL = """SELECT DISTINCT CAST(cost AS DOUBLE) AS cost, printf('%.2f', CAST(cost AS DOUBLE)) AS cost_text
FROM billing_export WHERE cost IS NOT NULL"""


def delta_text_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The printed percent change of each report line of one run date."""
    lines = drop_zero_cost_job(spark, tables_dir, run_date)
    return lines.select("project_id", "sku", "delta_pct", C.delta_text("delta_pct").alias("delta_text"))


DELTA_TEXT_SQL = _latest(COMPARISON_SQL, LINES_SQL) + """SELECT project_id, sku, delta_pct,
  coalesce(CAST(delta_pct AS VARCHAR) || '%', 'N/A') AS delta_text FROM lines"""


def sku_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct SKU text with its printed 45-character label."""
    skus = billing(spark, tables_dir).select(F.col("sku.description").alias("sku")).distinct()
    return skus.select("sku", C.sku_label("sku").alias("sku_label"))


SKU_LABEL_SQL = """SELECT DISTINCT sku.description AS sku, coalesce(substring(sku.description, 1, 45), 'None') AS sku_label
FROM billing_export"""


def report_labels_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Date caption and reply heading of every reported project and day."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    projects = lines.select("report_date", "project_id").distinct()
    return projects.select(
        "report_date",
        "project_id",
        C.date_caption("report_date").alias("date_caption"),
        C.project_heading("project_id").alias("heading"),
    )


REPORT_LABELS_SQL = _history(COMPARISON_SQL, LINES_SQL) + """SELECT DISTINCT report_date, project_id,
  '*Date:* ' || strftime(report_date, '%Y-%m-%d') AS date_caption, 'Project: ' || coalesce(project_id, 'None') AS heading
FROM lines"""


def column_widths_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, the SKU table's column widths over all its rows."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    return render.column_widths(lines, days)


COLUMN_WIDTHS_SQL = _history(COMPARISON_SQL, LINES_SQL, DAYS_SQL, f"""bysku AS (
  SELECT report_date, sku_label, printf('%.2f', CAST(sum(cost) AS DOUBLE)) AS cost_text,
         coalesce(CAST({_total_delta('sum(cost)', 'sum(coalesce(baseline_cost, 0))')} AS VARCHAR) || '%', 'N/A') AS delta_text
  FROM lines GROUP BY report_date, sku_label)""") + """SELECT d.report_date,
  CAST(greatest(3, coalesce(max(length(b.sku_label)), 0)) AS BIGINT) AS w_label,
  CAST(greatest(4, coalesce(max(length(b.cost_text)), 0)) AS BIGINT) AS w_cost,
  CAST(greatest(5, coalesce(max(length(b.delta_text)), 0)) AS BIGINT) AS w_delta
FROM days d LEFT JOIN bysku b ON d.report_date = b.report_date GROUP BY d.report_date"""


def text_table_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """The generic layout applied to the biggest line changes of each day: a four-column table, no footer."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    changes = ranking.biggest_line_changes(lines, 10).select(
        "report_date",
        "rank",
        C.project_text("project_id").alias("project"),
        C.sku_label("sku").alias("sku_label"),
        C.cost_text("cost").alias("cost_text"),
        C.cost_text("change").alias("change_text"),
    )
    return render.text_table(
        changes, ["report_date"], ["Project", "SKU", "Cost", "Change"],
        ["project", "sku_label", "cost_text", "change_text"], groups=days,
    )


def project_detail_rows_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day and project, all printed detail rows in order."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run, shared=False)
    return render.project_detail_rows(lines)


def sku_table_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, the summary SKU table text."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    return render.sku_table(lines, days)


def project_table_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, the project totals table text."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    return render.project_table(lines, days)


def project_detail_tables_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day and project, the detail table text of its reply."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run)
    return render.project_detail_tables(lines)


# ------------------------------------------------------------- messages


def summary_message_job(
    spark: SparkSession, tables_dir: str, project_breakdown: bool = False,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, the summary message's blocks as JSON."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    return messages.blocks_json(messages.summary_message(lines, days, project_breakdown))


def thread_messages_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, one reply per reported project, costliest first."""
    lines, _ = _history_lines(spark, tables_dir, first_run, last_run)
    return messages.blocks_json(messages.thread_messages(lines))


def message_envelope_job(
    spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL, fallback_text: str = DEFAULT_FALLBACK_TEXT,
    project_breakdown: bool = False,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Every summary and reply of every report day wrapped into its chat payload."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    return messages.report_messages(lines, days, channel, fallback_text, project_breakdown, thread_details=True)


def daily_cost_report_job(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, channel: str = DEFAULT_CHANNEL,
    project_breakdown: bool = False, thread_details: bool = False, work_dir: str | None = None,
    fallback_text: str = DEFAULT_FALLBACK_TEXT,
) -> DataFrame:
    """The whole report of one run date, written to the outbox and read back from it."""
    it = items(spark, tables_dir)
    run_date = run_date or latest_run_date(it)
    lines, days = _lines_and_days(it, run_date, run_date)
    box = work_folder(spark, "outbox", work_dir)
    outbox.write_outbox(messages.report_messages(lines, days, channel, fallback_text, project_breakdown, thread_details), box)
    return outbox.read_outbox(spark, box).where(F.col("report_date") == F.lit(_report_day(run_date))).select(
        "report_date", "seq", "parent_seq", "channel", "payload"
    )


def cost_report_backfill_job(
    spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL, project_breakdown: bool = False,
    thread_details: bool = True, work_dir: str | None = None,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """The report of every run date covering the table, in one job, written day by day to the outbox."""
    lines, days = _history_lines(spark, tables_dir, first_run, last_run)
    msgs = messages.report_messages(lines, days, channel, DEFAULT_FALLBACK_TEXT, project_breakdown, thread_details)
    box = work_folder(spark, "backfill", work_dir)
    outbox.write_outbox(msgs, box)
    written = outbox.read_outbox(spark, box).join(days, "report_date", "left_semi")
    return written.select("report_date", "seq", "parent_seq", "channel", "payload")


REQUEST_OUTBOX_SCHEMA = (
    "request_id bigint, seq bigint, parent_seq bigint, payload string, report_date date, channel string"
)


def report_requests_run_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The report messages of every request in report_requests, reruns collapsed.

    Every request's ``source_table`` is read as the folder's billing export.
    Messages are written to the outbox partitioned by report day and channel,
    so a rerun of a request replaces its earlier rows.
    """
    reqs = spark.read.parquet(table_path(tables_dir, "report_requests"))
    msgs = messages.request_messages(reqs, items(spark, tables_dir), DEFAULT_FALLBACK_TEXT, LAG)
    box = work_folder(spark, "requests", work_dir)
    outbox.write_outbox(msgs, box, partition_by=("report_date", "channel"))
    written = spark.read.schema(REQUEST_OUTBOX_SCHEMA).parquet(box).join(reqs.select("request_id"), "request_id", "left_semi")
    return written.select(
        "request_id", "report_date", "seq", "parent_seq", "channel", "payload"
    )


def posted_report_messages_job(
    spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL, project_breakdown: bool = False,
    thread_details: bool = True,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """The messages every scheduled run over the table's span would have posted at the time."""
    it = items(spark, tables_dir, keep=("export_time",))
    first_run, last_run = run_range(it, first_run, last_run)
    return messages.posted_report_messages(
        it, first_run, last_run, channel, DEFAULT_FALLBACK_TEXT, project_breakdown, thread_details, LAG
    )


def net_daily_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost before and after credits per usage day, project and SKU."""
    return compare.net_daily_cost(billing(spark, tables_dir))


NET_DAILY_COST_SQL = """WITH l AS (
  SELECT CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, project.id AS project_id, sku.description AS sku,
         CAST(cost AS DECIMAL(28,9)) AS cost,
         coalesce((SELECT sum(CAST(c.amount AS DECIMAL(28,9))) FROM unnest(credits) AS t(c)), 0) AS credits
  FROM billing_export)
SELECT usage_date, project_id, sku, CAST(sum(cost) AS DOUBLE) AS cost, CAST(sum(credits) AS DOUBLE) AS credits,
  CAST(sum(coalesce(cost, 0) + credits) AS DOUBLE) AS net_cost
FROM l WHERE usage_date IS NOT NULL GROUP BY usage_date, project_id, sku"""


# ------------------------------------------------------------- audits


def baseline_only_pairs_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, pairs billed only on the baseline day."""
    it = items(spark, tables_dir)
    first_run, last_run = run_range(it, first_run, last_run)
    return audit.baseline_only_pairs(it, first_run, last_run, LAG)


BASELINE_ONLY_PAIRS_SQL = _history() + """SELECT CAST(b.usage_date + 1 AS DATE) AS report_date, b.project_id, b.sku,
  CAST(b.cost AS DOUBLE) AS baseline_cost
FROM daily b
WHERE b.usage_date + 1 BETWEEN (SELECT first_day FROM bounds) AND (SELECT last_day FROM bounds)
  AND NOT EXISTS (SELECT 1 FROM daily a WHERE a.usage_date = b.usage_date + 1
                  AND a.project_id IS NOT DISTINCT FROM b.project_id AND a.sku IS NOT DISTINCT FROM b.sku)"""


def zero_net_pairs_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, comparison lines dropped because their cost nets to zero or is missing."""
    it = items(spark, tables_dir)
    first_run, last_run = run_range(it, first_run, last_run)
    return audit.zero_net_pairs(it, first_run, last_run, LAG)


ZERO_NET_PAIRS_SQL = _history(COMPARISON_SQL, """cnt AS (
  SELECT usage_date, project_id, sku, count(*) AS lines FROM items GROUP BY usage_date, project_id, sku)""") + """
SELECT c.report_date, c.project_id, c.sku, CAST(c.cost AS DOUBLE) AS cost, CAST(c.baseline_cost AS DOUBLE) AS baseline_cost, n.lines
FROM cmp c JOIN cnt n ON n.usage_date = c.report_date AND n.project_id IS NOT DISTINCT FROM c.project_id
  AND n.sku IS NOT DISTINCT FROM c.sku
WHERE c.cost IS NULL OR c.cost = 0"""


def null_project_spend_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, spend without a project and its unmatched previous-day counterpart."""
    it = items(spark, tables_dir)
    first, last = report_range(it, first_run, last_run)
    return audit.null_project_spend(it, first, last)


NULL_PROJECT_SPEND_SQL = _history("""d AS (
  SELECT usage_date, sum(money) AS spend, coalesce(sum(money) FILTER (WHERE project_id IS NULL), 0) AS np,
         count(*) FILTER (WHERE project_id IS NULL) AS nr
  FROM items WHERE usage_date IS NOT NULL GROUP BY usage_date)""") + """SELECT a.usage_date AS report_date,
  CAST(a.np AS DOUBLE) AS null_project_cost, a.nr AS null_project_rows, CAST(coalesce(b.np, 0) AS DOUBLE) AS unmatched_baseline,
  CASE WHEN coalesce(a.spend, 0) <> 0 THEN CAST(a.np AS DOUBLE) / CAST(a.spend AS DOUBLE) END AS share
FROM d a LEFT JOIN d b ON b.usage_date = a.usage_date - 1"""


def overall_spend_change_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day, the true change in spend beside the overall change the report prints."""
    it = items(spark, tables_dir)
    first_run, last_run = run_range(it, first_run, last_run)
    return audit.overall_spend_change(it, first_run, last_run, LAG)


OVERALL_SPEND_CHANGE_SQL = _history(COMPARISON_SQL, LINES_SQL, DAYS_SQL, """sp AS (
  SELECT usage_date, sum(money) AS spend FROM items GROUP BY usage_date)""", """tot AS (
  SELECT d.report_date, coalesce(sum(l.cost), 0) AS cost, coalesce(sum(coalesce(l.baseline_cost, 0)), 0) AS baseline_cost
  FROM days d LEFT JOIN lines l ON d.report_date = l.report_date GROUP BY d.report_date)""") + f"""
SELECT d.report_date, CAST(coalesce(a.spend, 0) AS DOUBLE) AS spend, CAST(coalesce(b.spend, 0) AS DOUBLE) AS baseline_spend,
  {_total_delta('coalesce(a.spend, 0)', 'coalesce(b.spend, 0)')} AS spend_delta_pct,
  {_total_delta('t.cost', 't.baseline_cost')} AS reported_delta_pct
FROM days d LEFT JOIN sp a ON a.usage_date = d.report_date LEFT JOIN sp b ON b.usage_date = d.report_date - 1
  LEFT JOIN tot t ON t.report_date = d.report_date"""


def cost_type_spend_change_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day and cost type, spend beside the baseline day and its part of the day's change."""
    it = items(spark, tables_dir, keep=("cost_type",))
    first_run, last_run = run_range(it, first_run, last_run)
    return audit.cost_type_spend_change(it, first_run, last_run, LAG)


COST_TYPE_SPEND_CHANGE_SQL = _with(ITEMS_SQL.replace("export_time, cost,", "export_time, cost, cost_type,"), SPAN_SQL, """f AS (
  SELECT usage_date AS report_date, cost_type, money AS cur, NULL AS base FROM items
  UNION ALL
  SELECT CAST(usage_date + 1 AS DATE), cost_type, NULL, money FROM items)""", """g AS (
  SELECT report_date, cost_type, coalesce(sum(cur), 0) AS spend, coalesce(sum(base), 0) AS baseline_spend
  FROM f WHERE report_date BETWEEN (SELECT first_day FROM span) AND (SELECT last_day FROM span)
  GROUP BY report_date, cost_type)""") + f"""SELECT report_date, cost_type, CAST(spend AS DOUBLE) AS spend,
  CAST(baseline_spend AS DOUBLE) AS baseline_spend, CAST(spend - baseline_spend AS DOUBLE) AS change,
  {_total_delta('spend', 'baseline_spend')} AS delta_pct,
  CASE WHEN CAST(sum(spend - baseline_spend) OVER (PARTITION BY report_date) AS DOUBLE) <> 0
       THEN CAST(spend - baseline_spend AS DOUBLE) / CAST(sum(spend - baseline_spend) OVER (PARTITION BY report_date) AS DOUBLE)
  END AS change_share
FROM g"""


def export_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage days in the table's span without any billing row, and the report days they spoil."""
    return audit.export_gaps(items(spark, tables_dir))


EXPORT_GAPS_SQL = _with(ITEMS_SQL, SPAN_SQL, DAYS_SQL) + """SELECT report_date AS usage_date, report_date,
  CAST(report_date + 1 AS DATE) AS next_report_date
FROM days WHERE report_date NOT IN (SELECT usage_date FROM items WHERE usage_date IS NOT NULL)"""


def sku_label_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU texts that share their printed label with another text."""
    return audit.sku_label_collisions(billing(spark, tables_dir))


SKU_LABEL_COLLISIONS_SQL = """WITH s AS (
  SELECT sku.description AS sku, substring(sku.description, 1, 45) AS sku_label, sum(CAST(cost AS DECIMAL(28,9))) AS cost
  FROM billing_export WHERE sku.description IS NOT NULL GROUP BY sku.description),
c AS (SELECT *, count(*) OVER (PARTITION BY sku_label) AS skus_in_label FROM s)
SELECT sku_label, sku, skus_in_label, CAST(cost AS DOUBLE) AS cost FROM c WHERE skus_in_label >= 2"""


def sku_description_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU ids exported under several description texts, beside the price list's text."""
    catalog = spark.read.parquet(table_path(tables_dir, "sku_catalog"))
    return audit.sku_description_drift(billing(spark, tables_dir), catalog)


SKU_DESCRIPTION_DRIFT_SQL = """WITH p AS (
  SELECT sku.id AS sku_id, sku.description AS description, count(*) AS rows,
         min(usage_start_time) AS first_seen, max(usage_start_time) AS last_seen
  FROM billing_export WHERE sku.id IS NOT NULL AND sku.description IS NOT NULL GROUP BY sku.id, sku.description),
d AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS n FROM p)
SELECT d.sku_id, d.description, d.rows, d.first_seen, d.last_seen, c.sku_description AS catalog_description,
  CASE WHEN c.sku_description IS NOT NULL THEN d.description = c.sku_description END AS matches_catalog
FROM d LEFT JOIN sku_catalog c ON c.sku_id = d.sku_id WHERE d.n >= 2"""


def uncatalogued_skus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per usage day on SKU ids the price list lacks or has retired."""
    catalog = spark.read.parquet(table_path(tables_dir, "sku_catalog"))
    return audit.uncatalogued_skus(billing(spark, tables_dir), catalog)


UNCATALOGUED_SKUS_SQL = """WITH b AS (
  SELECT CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, sku.id AS sku_id, count(*) AS rows,
         sum(CAST(cost AS DECIMAL(28,9))) AS cost
  FROM billing_export GROUP BY 1, 2)
SELECT b.usage_date, b.sku_id, CASE WHEN b.sku_id IS NULL OR c.sku_id IS NULL THEN 'missing' ELSE 'retired' END AS status,
  b.rows, CAST(b.cost AS DOUBLE) AS cost
FROM b LEFT JOIN sku_catalog c ON c.sku_id = b.sku_id
WHERE b.sku_id IS NULL OR c.sku_id IS NULL OR c.retired"""


def repeated_row_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage day and project, cost carried by repeated copies of whole rows."""
    return audit.repeated_row_impact(billing(spark, tables_dir))


# Whole rows with their number of copies, every column compared.
DISTINCT_ROWS_SQL = """r AS (
  SELECT *, CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, count(*) AS copies
  FROM (SELECT * FROM billing_export) GROUP BY ALL)"""

REPEATED_ROW_IMPACT_SQL = _with(DISTINCT_ROWS_SQL) + """SELECT usage_date, project.id AS project_id,
  CAST(sum(copies - 1) AS BIGINT) AS extra_rows,
  CAST(sum(CASE WHEN copies > 1 THEN CAST(cost AS DECIMAL(28,9)) * (copies - 1) END) AS DOUBLE) AS extra_cost,
  CAST(sum(CAST(cost AS DECIMAL(28,9)) * copies) AS DOUBLE) AS cost_as_given,
  CAST(sum(CAST(cost AS DECIMAL(28,9))) AS DOUBLE) AS cost_distinct
FROM r GROUP BY usage_date, project.id HAVING sum(copies - 1) > 0"""


def billing_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage day, counts of the export defects that change the report."""
    return audit.billing_quality_report(billing(spark, tables_dir), LAG)


BILLING_QUALITY_REPORT_SQL = _with(DISTINCT_ROWS_SQL) + """SELECT usage_date,
  CAST(sum(copies) AS BIGINT) AS rows,
  CAST(coalesce(sum(copies) FILTER (WHERE project IS NULL OR project.id IS NULL), 0) AS BIGINT) AS null_project,
  CAST(coalesce(sum(copies) FILTER (WHERE sku.description IS NULL), 0) AS BIGINT) AS null_sku,
  CAST(coalesce(sum(copies) FILTER (WHERE cost IS NULL), 0) AS BIGINT) AS null_cost,
  CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(copies) FILTER (WHERE export_time >= CAST(usage_date + 2 AS TIMESTAMP) + INTERVAL 9 HOUR), 0) AS BIGINT) AS late_rows,
  CAST(coalesce(sum(copies) FILTER (WHERE cost = 0), 0) AS BIGINT) AS zero_cost
FROM r WHERE usage_date IS NOT NULL GROUP BY usage_date"""


def restatement_audit_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Per report day and project, cost as the scheduled run saw it against the table as it stands."""
    it = items(spark, tables_dir, keep=("export_time",))
    first, last = report_range(it, first_run, last_run)
    return audit.restatement_audit(it, first, last, LAG)


RESTATEMENT_AUDIT_SQL = _with(ITEMS_SQL) + """SELECT usage_date AS report_date, project_id,
  CAST(sum(CASE WHEN export_time < CAST(usage_date + 2 AS TIMESTAMP) + INTERVAL 9 HOUR THEN coalesce(money, 0) ELSE 0 END) AS DOUBLE) AS reported_cost,
  CAST(sum(coalesce(money, 0)) AS DOUBLE) AS current_cost,
  CAST(sum(coalesce(money, 0)) - sum(CASE WHEN export_time < CAST(usage_date + 2 AS TIMESTAMP) + INTERVAL 9 HOUR THEN coalesce(money, 0) ELSE 0 END) AS DOUBLE) AS restated_cost,
  count(*) FILTER (WHERE export_time >= CAST(usage_date + 2 AS TIMESTAMP) + INTERVAL 9 HOUR) AS late_rows
FROM items WHERE usage_date IS NOT NULL GROUP BY usage_date, project_id"""


# ------------------------------------------------------------- as of run


def report_as_of_run_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """The comparison each scheduled run over the table's span would have seen."""
    it = items(spark, tables_dir, keep=("export_time",))
    first_run, last_run = run_range(it, first_run, last_run)
    return compare.report_as_of_run(it, first_run, last_run, LAG)


AS_OF_RUN_SQL = _with(ITEMS_SQL, SPAN_SQL, """seen AS (
  SELECT i.*, CAST(d AS DATE) AS report_date FROM items i, span,
    range(span.first_day, span.last_day + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE i.usage_date IN (CAST(d AS DATE), CAST(d AS DATE) - 1)
    AND i.export_time < CAST(CAST(d AS DATE) + 2 AS TIMESTAMP) + INTERVAL 9 HOUR)""", """cur AS (
  SELECT report_date, project_id, sku, sum(money) AS cost FROM seen WHERE usage_date = report_date GROUP BY ALL)""", """base AS (
  SELECT report_date, project_id, sku, sum(money) AS cost FROM seen WHERE usage_date = report_date - 1 GROUP BY ALL)""") + """
SELECT a.report_date, a.project_id, a.sku, CAST(a.cost AS DOUBLE) AS cost, CAST(b.cost AS DOUBLE) AS baseline_cost,
  CASE WHEN b.cost IS NULL OR b.cost = 0 OR a.cost IS NULL THEN NULL
       ELSE CAST(round((CAST(a.cost AS DOUBLE) - CAST(b.cost AS DOUBLE)) / CAST(b.cost AS DOUBLE) * 100) AS BIGINT) END AS delta_pct
FROM cur a LEFT JOIN base b ON a.report_date = b.report_date AND a.project_id = b.project_id AND a.sku = b.sku"""


def daily_run_replay_job(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Replay the scheduled run day after day over the table's span; returns the history table."""
    it = items(spark, tables_dir, keep=("export_time",))
    first_run, last_run = run_range(it, first_run, last_run)
    return replay.daily_run_replay(spark, it, first_run, last_run, work_folder(spark, "replay", work_dir), lag_days=LAG)


# ------------------------------------------------------------- streams


def incremental_daily_cost_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily cost kept current over the billing export read as a stream."""
    root = work_folder(spark, "daily-stream", work_dir)
    return stream_daily.incremental_daily_cost(
        spark, table_path(tables_dir, "billing_export"), f"{root}/daily", f"{root}/checkpoint"
    )


def late_row_monitor_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per usage day, rows and cost that landed after the day's scheduled run, over the streamed export."""
    root = work_folder(spark, "late-rows", work_dir)
    return stream_daily.late_row_monitor(
        spark, table_path(tables_dir, "billing_export"), f"{root}/monitor", f"{root}/checkpoint", lag_days=LAG
    )


LATE_ROW_MONITOR_SQL = _with(ITEMS_SQL, """c AS (SELECT *, CAST(usage_date + 2 AS TIMESTAMP) + INTERVAL 9 HOUR AS cutoff FROM items)""") + """
SELECT usage_date, count(*) AS rows_total, count(*) FILTER (WHERE export_time >= cutoff) AS late_rows,
  CAST(coalesce(sum(money) FILTER (WHERE export_time >= cutoff), 0) AS DOUBLE) AS late_cost,
  CAST(max(floor(epoch_us(export_time - cutoff) / 3600000000)) FILTER (WHERE export_time >= cutoff) AS BIGINT) AS max_delay_hours
FROM c WHERE usage_date IS NOT NULL GROUP BY usage_date"""


def streaming_comparison_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The comparison of every report day, kept current over the streamed export."""
    root = work_folder(spark, "comparison-stream", work_dir)
    return stream_comparison.streaming_comparison(
        spark, table_path(tables_dir, "billing_export"), f"{root}/store", f"{root}/checkpoint"
    )


def comparison_history_merge_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """A stored comparison history, brought up to date with the export rows that landed since the last call."""
    root = work_folder(spark, "history-merge", work_dir)
    stored = day_store.store_billing_days(spark, table_path(tables_dir, "billing_export"), f"{root}/days", f"{root}/checkpoint")
    return stream_comparison.merge_stored_days(spark, f"{root}/days", stored.drop("usage_date").schema, root)


def streaming_message_outbox_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The outbox kept current over the streamed export: changed report days get their messages re-issued."""
    root = work_folder(spark, "outbox-stream", work_dir)
    return stream_comparison.streaming_message_outbox(
        spark, table_path(tables_dir, "billing_export"), f"{root}/store", f"{root}/checkpoint", f"{root}/outbox",
        DEFAULT_CHANNEL, DEFAULT_FALLBACK_TEXT, project_breakdown=True, thread_details=True,
    )


# ------------------------------------------------------------- estimates and models


def approx_distinct_skus_per_project_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage day and project, an estimate of distinct SKUs billed."""
    return approx.approx_distinct_skus_per_project(items(spark, tables_dir))


def approx_cost_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage day and project, approximate median and 95th percentile of line cost."""
    return approx.approx_cost_quantiles(items(spark, tables_dir))


def approx_top_skus_job(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The 30 SKU labels with the greatest total cost over the whole history."""
    return approx.approx_top_skus(items(spark, tables_dir), k)


def sampled_daily_total_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Per usage day, total cost estimated from a 1% row sample, with its standard error."""
    return approx.sampled_daily_total(items(spark, tables_dir), fraction)


def cost_anomaly_model_job(
    spark: SparkSession, tables_dir: str,
    first_run: dt.date | None = None, last_run: dt.date | None = None,
) -> DataFrame:
    """Report lines of every day scored against the pair's usual daily cost and noise."""
    it = items(spark, tables_dir)
    first, last = report_range(it, first_run, last_run)
    return models.cost_anomaly_model(it, first, last)


def daily_cost_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day cost forecasts per project over its whole history, with the day after the data."""
    return models.daily_cost_forecast(items(spark, tables_dir))
