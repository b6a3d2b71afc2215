"""The mended export: repeats, lost ids, SKU texts and rows set aside."""

import datetime as dt

from conftest import ts

from costlens import jobs, spend_jobs

DDL = "project struct<id:string,number:string>, sku struct<id:string,description:string>, usage_start_time timestamp, cost double, labels array<struct<key:string,value:string>>"


def test_rows_are_mended_and_reports_run_from_them(spark, tmp_path):
    used, label = ts("2026-06-02 10:00:00"), [("env", None)]
    rows = [
        (("a", "1"), ("s1", "old text"), used, 2.0, label), (("a", "1"), ("s1", "old text"), used, 2.0, label),  # delivered twice
        ((None, "1"), ("s1", "New text "), used, 2.0, label),  # equal to the first only once mended
        (("b", "2"), ("s9", "not listed"), used, 3.0, None), (("c", "2"), ("s9", None), used, 4.0, None),
        ((None, "2"), (None, "no id"), used, 5.0, None), (None, None, used, None, None), (("a", "1"), ("s1", "x"), used, None, None),
    ]
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(rows, DDL).write.parquet(f"{tables}/billing_export.parquet")
    spark.createDataFrame([("s1", "New text ")], "sku_id string, sku_description string").write.parquet(f"{tables}/sku_catalog.parquet")
    found = sorted((tuple(r)[:2] + tuple(r)[3:] for r in spend_jobs.billing_export_repair_job(spark, tables, out).collect()), key=str)
    assert found == sorted([
        ("a", "New text ", 2.0, True), ("a", "New text ", 2.0, True), ("b", "not listed", 3.0, True), ("c", None, 4.0, False),
        (None, "no id", 5.0, True), (None, None, None, False), ("a", "New text ", None, False),
    ], key=str)
    assert spark.read.parquet(f"{out}/billing_export.parquet").columns == ["project", "sku", "usage_start_time", "cost", "labels"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine.parquet").collect())
    assert reasons == ["no SKU", "no SKU and no cost", "no cost"]
    report = jobs.daily_cost_report_job(spark, out, dt.date(2026, 6, 4)).collect()
    assert "12.00" in report[0].payload
