"""Physical plans: bounds pushed to the scan, four leaves read, no Python in the plan."""

import os
import re

import pytest

from costlens import jobs


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_day_bounds_reach_the_parquet_reader(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    text = plan_text(jobs.day_over_day_join_job(spark, folder))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "GreaterThanOrEqual(usage_start_time" in pushed and "LessThan(usage_start_time" in pushed
    schema = re.search(r"ReadSchema: (struct<.*?>)\n", text + "\n").group(1)
    assert "labels" not in schema and "credits" not in schema and "export_time" not in schema
    assert "project:struct<id:string>" in schema and "sku:struct<description:string>" in schema


def test_comparison_is_one_shuffle(spark, data_dir):
    text = plan_text(jobs.report_series_job(spark, os.path.join(data_dir, "sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


@pytest.mark.parametrize(
    "name",
    ["daily_cost", "report_series", "sku_table", "project_detail_tables", "thread_messages", "report_as_of_run",
     "billing_quality_report", "approx_distinct_skus_per_project", "approx_cost_quantiles", "cost_anomaly_model",
     "daily_cost_forecast", "comparison_order"],
)
def test_no_python_udf_in_plan(spark, data_dir, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)


def test_comparison_order_has_no_single_partition_window(spark, data_dir):
    text = plan_text(jobs.comparison_order_job(spark, os.path.join(data_dir, "sf0.01")))
    # Only the per-project count table (one row per project) is ordered in one partition.
    assert text.count("SinglePartition") <= 1


@pytest.mark.parametrize(
    "name", ["daily_cost_forecast", "overall_spend_change", "null_project_spend", "export_gaps", "comparison_order"]
)
def test_the_export_is_scanned_once_at_most(spark, data_dir, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"FileScan parquet", text)) <= 1


@pytest.mark.parametrize(
    "name", ["sku_rollup", "project_rollup", "sku_ranking", "project_ranking", "project_sku_ranking", "project_detail_rows",
             "report_labels", "biggest_line_changes", "project_cost_share"]
)
def test_lines_read_once_are_not_written_first(spark, data_dir, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"FileScan parquet", text)) == 1 and "ExistingRDD" not in text
