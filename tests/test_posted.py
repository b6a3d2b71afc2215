"""Posted messages equal a report run on the rows exported before each scheduled run."""

import datetime as dt
import os

from pyspark.sql import functions as F

from costlens import jobs
from costlens.functions.columns import utc_midnight
from costlens.plans.messages import cost_report_backfill, posted_report_messages


def test_posted_messages_equal_reports_on_exported_rows(spark, data_dir):
    items = jobs.items(spark, os.path.join(data_dir, "sf0.001"), keep=("export_time",))
    first, last = jobs.run_range(items)
    posted = posted_report_messages(items, first, last, "C9", thread_details=True, project_breakdown=True)
    for run in (first, first + (last - first) / 2, last):
        cutoff = utc_midnight(run) + dt.timedelta(hours=9)
        seen = items.where(F.col("export_time") < F.lit(cutoff))
        expected = cost_report_backfill(seen, run, run, "C9", thread_details=True, project_breakdown=True)
        day = run - dt.timedelta(days=2)
        got = posted.where(F.col("report_date") == F.lit(day))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
