"""Reports asked for by request, messages re-issued while rows stream in, and exports that lack a field."""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import billing_frame, ts
from pyspark.sql import functions as F

from costlens import jobs
from costlens.plans.messages import cost_report_backfill
from costlens.sources.billing import BillingSchemaError, billing_scan, nested_projection
from costlens.streaming.comparison import streaming_message_outbox
from costlens.streaming.daily import late_row_monitor

LINES = [
    ("atlas", "vm core", "2024-05-01 10:00:00", 4.0), ("atlas", "vm core", "2024-05-02 10:00:00", 5.0),
    ("atlas", "disk", "2024-05-02 23:59:59", 1.5), ("borealis", "disk", "2024-05-02 01:00:00", 2.0),
    ("borealis", "disk", "2024-05-03 01:00:00", 3.0), (None, "tax", "2024-05-03 02:00:00", 0.5),
]
MESSAGE = ["report_date", "seq", "parent_seq", "channel", "payload"]
REQUESTS = "request_id long, run_date date, channel_id string, project_breakdown boolean, thread_details boolean, source_table string, requested_at timestamp"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_one_outcome_for_each_run_date_and_channel(spark, scratch):
    fourth, fifth, ninth = (dt.date(2024, 5, day) for day in (4, 5, 9))
    early, late = ts("2024-05-04 08:00:00"), ts("2024-05-04 09:00:00")
    asked = [
        (1, fourth, "C1", True, True, "billing_export", early), (2, fourth, " C1 ", False, True, "billing_export", late),  # 2 is later
        (3, fifth, "C1", None, True, "billing_export", late), (4, fifth, "C1", True, None, "billing_export", late),  # a tie: 4
        (5, fourth, "U7", True, False, "billing_export", early), (6, ninth, "C1", None, None, "billing_export", early),  # no usage
        (7, fourth, None, True, True, "billing_export", late), (8, fourth, "  ", True, True, "billing_export", late),
    ]
    billing_frame(spark, LINES).write.parquet(f"{scratch}/billing_export.parquet")
    spark.createDataFrame(asked, REQUESTS).write.parquet(f"{scratch}/report_requests.parquet")
    got = jobs.report_requests_run_job(spark, scratch)
    assert got.columns == ["request_id", *MESSAGE]
    assert {r["request_id"] for r in got.collect()} == {2, 4, 5, 6}
    items = jobs.items(spark, scratch)
    for request, run, channel, breakdown, replies in [(2, fourth, "C1", False, True), (4, fifth, "C1", True, False), (5, fourth, "U7", True, False), (6, ninth, "C1", False, False)]:
        expected = cost_report_backfill(items, run, run, channel, project_breakdown=breakdown, thread_details=replies)
        assert rows(got.where(F.col("request_id") == request).select(MESSAGE)) == rows(expected.select(MESSAGE))
    assert got.where("request_id = 2").count() == 3  # a summary and two projects' replies
    assert got.where("request_id = 6").count() == 1


def test_streamed_messages_follow_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    args = (spark, landing, f"{scratch}/store", f"{scratch}/checkpoint", f"{scratch}/outbox", "C1")
    for part in (LINES[:2], LINES[2:5], LINES[5:]):
        billing_frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        got = streaming_message_outbox(*args, project_breakdown=True, thread_details=True)
    items = nested_projection(billing_frame(spark, LINES))
    expected = cost_report_backfill(items, dt.date(2024, 5, 3), dt.date(2024, 5, 5), "C1", project_breakdown=True, thread_details=True)
    third = F.col("report_date") <= F.lit(dt.date(2024, 5, 3))  # the stream also reports the day after, which has no usage yet
    assert rows(got.where(third)) == rows(expected.select(MESSAGE))


def test_late_rows_rewrite_only_their_day(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/monitor"
    exported = F.lit(ts("2024-05-04 09:30:00"))
    first = billing_frame(spark, LINES).withColumn("export_time", F.col("usage_start_time"))
    first.coalesce(1).write.parquet(landing)
    late_row_monitor(spark, landing, table, f"{scratch}/checkpoint")
    files = {r["usage_date"]: r["file"] for r in spark.read.parquet(table).select("usage_date", F.input_file_name().alias("file")).collect()}
    billing_frame(spark, LINES[1:2]).withColumn("export_time", exported).coalesce(1).write.mode("append").parquet(landing)
    got = late_row_monitor(spark, landing, table, f"{scratch}/checkpoint")
    after = {r["usage_date"]: r["file"] for r in spark.read.parquet(table).select("usage_date", F.input_file_name().alias("file")).collect()}
    assert [day.day for day in sorted(files) if files[day] != after[day]] == [2]
    assert rows(got) == [(dt.date(2024, 5, 1), 1, 0, 0.0, None), (dt.date(2024, 5, 2), 4, 1, 5.0, 0), (dt.date(2024, 5, 3), 2, 0, 0.0, None)]


@pytest.mark.parametrize("field, change", [
    ("project.id", lambda df: df.withColumn("project", F.struct(F.lit("x").alias("name")))),
    ("sku.description", lambda df: df.drop("sku")),
    ("usage_start_time", lambda df: df.withColumn("usage_start_time", F.lit("2024-05-01"))),
    ("cost", lambda df: df.withColumn("cost", F.lit("4.0"))),
])
def test_an_export_without_a_needed_field_is_refused_by_name(spark, scratch, field, change):
    change(billing_frame(spark, LINES)).write.parquet(f"{scratch}/export.parquet")
    with pytest.raises(BillingSchemaError, match=field):
        billing_scan(spark, f"{scratch}/export.parquet")


def test_costs_may_be_decimals(spark, scratch):
    exact = billing_frame(spark, LINES).withColumn("cost", F.col("cost").cast("decimal(12,3)"))
    exact.write.parquet(f"{scratch}/export.parquet")
    total = billing_scan(spark, f"{scratch}/export.parquet").agg(F.sum("cost")).first()[0]
    assert Decimal(total) == Decimal(16)
