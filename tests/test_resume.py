"""Jobs with state carry on where they stopped when given the same folder."""

import os

import pytest

from costlens import jobs


def rows(df):
    found = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(found, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize(
    "job, whole",
    [
        (jobs.incremental_daily_cost_job, jobs.daily_cost_job),
        (jobs.streaming_comparison_job, jobs.report_series_job),
        (jobs.comparison_history_merge_job, jobs.report_series_job),
    ],
)
def test_a_second_call_on_a_grown_export_matches_a_full_run(spark, data_dir, scratch, job, whole):
    export = spark.read.parquet(os.path.join(data_dir, "sf0.001", "billing_export.parquet"))
    early = "export_time < timestamp'2026-07-20 00:00:00'"
    landing = f"{scratch}/tables"
    export.where(early).coalesce(1).write.parquet(f"{landing}/billing_export.parquet")
    job(spark, landing, work_dir=f"{scratch}/state").count()
    export.where(f"not ({early})").coalesce(1).write.mode("append").parquet(f"{landing}/billing_export.parquet")
    assert rows(job(spark, landing, work_dir=f"{scratch}/state")) == rows(whole(spark, landing))


def test_a_rerun_replaces_its_day_in_the_outbox(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    with_replies = jobs.daily_cost_report_job(spark, folder, thread_details=True, work_dir=scratch).count()
    assert with_replies > 1
    assert jobs.daily_cost_report_job(spark, folder, work_dir=scratch).count() == 1
