"""Streams and stored histories equal the batch results, across restarts and replays."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costlens import jobs
from costlens.operators.compare import daily_cost, report_as_of_run, report_series
from costlens.plans.replay import daily_run_replay
from costlens.streaming.comparison import comparison_history_merge, streaming_comparison
from costlens.streaming.daily import incremental_daily_cost, late_row_monitor


def rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def export_slices(data_dir, tmp_path_factory):
    """The sf0.001 export cut into three files in arrival (export time) order."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "billing_export.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("export_time", "ascending")]))
    folder = tmp_path_factory.mktemp("slices")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    paths = []
    for i in range(3):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(path)
    return paths


def land(paths, source, upto):
    source.mkdir(exist_ok=True)
    for p in paths[:upto]:
        target = source / p.name
        if not target.exists():
            target.write_bytes(p.read_bytes())


def test_incremental_daily_cost_survives_restart_and_replay(spark, data_dir, export_slices, tmp_path):
    source = tmp_path / "landing"
    args = (spark, str(source), str(tmp_path / "daily"), str(tmp_path / "checkpoint"))
    land(export_slices, source, 1)
    first = incremental_daily_cost(*args, max_files_per_trigger=1)
    assert first.count() > 0
    land(export_slices, source, 3)
    incremental_daily_cost(*args, max_files_per_trigger=1)
    again = incremental_daily_cost(*args, max_files_per_trigger=1)
    expected = daily_cost(jobs.items(spark, os.path.join(data_dir, "sf0.001")))
    assert rows(again) == rows(expected)


def test_streaming_comparison_equals_report_series(spark, data_dir, export_slices, tmp_path):
    source = tmp_path / "landing"
    land(export_slices, source, 2)
    args = (spark, str(source), str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    streaming_comparison(*args, max_files_per_trigger=1)
    land(export_slices, source, 3)
    got = streaming_comparison(*args, max_files_per_trigger=1)
    items = jobs.items(spark, os.path.join(data_dir, "sf0.001"))
    first, last = jobs.report_range(items)
    assert rows(got) == rows(report_series(items, first, last))


def test_late_row_monitor_counts_rows_after_the_run(spark, data_dir, export_slices, tmp_path):
    source = tmp_path / "landing"
    land(export_slices, source, 1)
    args = (spark, str(source), str(tmp_path / "monitor"), str(tmp_path / "checkpoint"))
    late_row_monitor(*args, max_files_per_trigger=1)
    land(export_slices, source, 3)
    got = {r.usage_date: r for r in late_row_monitor(*args, max_files_per_trigger=1).collect()}
    # Brute force over the rows in Python.
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "billing_export.parquet")).to_pylist()
    expected = {}
    for r in table:
        day = r["usage_start_time"].astimezone(dt.timezone.utc).date()
        cutoff = dt.datetime(day.year, day.month, day.day, 9, tzinfo=dt.timezone.utc) + dt.timedelta(days=2)
        e = expected.setdefault(day, [0, 0, 0.0, None])
        e[0] += 1
        if r["export_time"] >= cutoff:
            e[1] += 1
            e[2] += r["cost"] or 0.0
            hours = int((r["export_time"] - cutoff).total_seconds() // 3600)
            e[3] = hours if e[3] is None else max(e[3], hours)
    assert set(got) == set(expected)
    for day, (total, late, cost, delay) in expected.items():
        g = got[day]
        assert (g.rows_total, g.late_rows, g.max_delay_hours) == (total, late, delay)
        assert g.late_cost == pytest.approx(cost, abs=1e-6)


def test_history_merge_of_a_grown_export_matches_recompute(spark, data_dir, scratch):
    raw = jobs.billing(spark, os.path.join(data_dir, "sf0.001"))
    root = f"{scratch}/merge"
    comparison_history_merge(spark, raw.where("export_time < timestamp'2026-07-15 00:00:00'"), root)
    got = comparison_history_merge(spark, raw, root)
    assert rows(comparison_history_merge(spark, raw, root)) == rows(got)
    items = jobs.items(spark, os.path.join(data_dir, "sf0.001"))
    first, last = jobs.report_range(items)
    assert rows(got) == rows(report_series(items, first, last))


def test_replay_resumes_and_equals_as_of_runs(spark, data_dir, scratch):
    items = jobs.items(spark, os.path.join(data_dir, "sf0.001"), keep=("export_time",))
    first, last = jobs.run_range(items)
    middle = first + (last - first) / 2
    root = f"{scratch}/replay"
    daily_run_replay(spark, items, first, middle, root, chunk_days=10)
    got = daily_run_replay(spark, items, first, last, root, chunk_days=10)
    assert rows(got) == rows(report_as_of_run(items, first, last))
    log = spark.read.parquet(f"{root}/finished_runs")
    assert log.count() == log.select(F.countDistinct("run_date")).first()[0] == (last - first).days + 1


def test_merge_into_daily_counts_a_replayed_batch_once(spark, scratch):
    from conftest import billing_frame
    from costlens.sources.billing import nested_projection
    from costlens.streaming.daily import merge_into_daily, read_daily_cost

    path = f"{scratch}/daily"
    first = billing_frame(spark, [("p1", "vm", "2024-03-01 10:00:00", 1.5), ("p1", "vm", "2024-03-02 10:00:00", 2.0)])
    second = billing_frame(spark, [("p1", "vm", "2024-03-02 11:00:00", 0.25), (None, "disk", "2024-03-03 01:00:00", 4.0)])
    assert merge_into_daily(nested_projection(first), 0, path) == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    merge_into_daily(nested_projection(second), 1, path)
    # A restart hands the same batch ids and rows over again.
    merge_into_daily(nested_projection(second), 1, path)
    merge_into_daily(nested_projection(first), 0, path)
    got = rows(read_daily_cost(spark, path))
    assert got == [
        (dt.date(2024, 3, 1), "p1", "vm", 1.5),
        (dt.date(2024, 3, 2), "p1", "vm", 2.25),
        (dt.date(2024, 3, 3), None, "disk", 4.0),
    ]
