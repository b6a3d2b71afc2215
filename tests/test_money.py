"""Costs far below a cent count in full."""

import datetime as dt

from conftest import billing_frame
from pyspark.sql import functions as F

from costlens.operators.audit import cost_type_spend_change, repeated_row_impact
from costlens.operators.approx import approx_distinct_skus_per_project
from costlens.operators.compare import report_lines_exact, comparison_exact
from costlens.operators.rollup import overall_total_exact, rollup_levels_exact
from costlens.plans.render import project_detail_rows
from costlens.sources.billing import nested_projection

DAY = dt.date(2024, 3, 1)


def test_tiny_costs_stay_and_opposite_ones_cancel(spark):
    rows = [("p", "request", "2024-03-01 10:00:00", 4e-10)] * 1000
    rows += [("p", "even", "2024-03-01 10:00:00", c) for c in (0.1, 0.2, -0.3)]
    items = nested_projection(billing_frame(spark, rows))
    lines = report_lines_exact(comparison_exact(items, DAY, DAY)).collect()
    assert [(r["sku"], float(r["cost"])) for r in lines] == [("request", 4e-7)]


def test_cost_of_repeated_tiny_rows(spark):
    got = repeated_row_impact(billing_frame(spark, [("p", "request", "2024-03-01 10:00:00", 3.4e-7)] * 3)).first()
    assert (got["extra_rows"], got["extra_cost"], got["cost_as_given"]) == (2, 6.8e-7, 1.02e-6)


def test_an_empty_sku_text_counts_as_one(spark):
    rows = [("p", sku, "2024-03-01 10:00:00", 1.0) for sku in ("", "a", "a", None)]
    got = approx_distinct_skus_per_project(nested_projection(billing_frame(spark, rows))).first()
    assert got["skus_estimate"] == 2


def test_tiny_cost_is_the_same_at_every_level(spark):
    items = nested_projection(billing_frame(spark, [("p", "request", "2024-03-01 10:00:00", 4e-10)]))
    lines, days = report_lines_exact(comparison_exact(items, DAY, DAY)), spark.createDataFrame([(DAY,)], "report_date date")
    levels = {r["level"]: float(r["cost"]) for r in rollup_levels_exact(lines, days).collect()}
    assert levels == {"sku": 4e-10, "project": 4e-10, "overall": 4e-10}
    assert float(overall_total_exact(lines, days).first()["cost"]) == 4e-10
    run = DAY + dt.timedelta(days=2)
    assert cost_type_spend_change(items.withColumn("cost_type", F.lit("regular")), run, run).first()["spend"] == 4e-10


def test_detail_rows_of_a_project_in_printed_order(spark):
    rows = [("p", "disk", "2024-02-29 10:00:00", 2.0), ("p", "disk", "2024-03-01 10:00:00", 3.0), ("p", "cpu", "2024-03-01 10:00:00", 12.5)]
    rows += [("p", "free", "2024-03-01 10:00:00", 0.0), (None, "x" * 50, "2024-03-01 10:00:00", -1.0)]
    lines = report_lines_exact(comparison_exact(nested_projection(billing_frame(spark, rows)), DAY, DAY))
    found = {r["project_id"]: [tuple(x) for x in r["rows"]] for r in project_detail_rows(lines).collect()}
    assert found == {"p": [("cpu", "12.50", "N/A"), ("disk", "3.00", "50%")], None: [("x" * 45, "-1.00", "N/A")]}
