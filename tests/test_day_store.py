"""The stored export and the spend alerts do not depend on how rows were split into batches."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from conftest import ts
from pyspark.sql import functions as F

from costlens.plans.messages import cost_report_backfill
from costlens.sources.billing import nested_projection
from costlens.operators.compare import report_series
from costlens.streaming import comparison, day_store

DDL = ("project struct<id:string>, sku struct<description:string>, usage_start_time timestamp, cost double, "
       "export_time timestamp, labels array<struct<key:string,value:string>>")
HOUR = dt.timedelta(hours=1)


def export_rows(seed, count=300):
    """Made-up billing rows in order of export: repeated ones, late ones, and some without project or cost."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        used = ts("2026-06-01 00:00:00") + rng.randrange(96) * HOUR
        landed = used + rng.choice([1, 2, 5, 30, 400]) * HOUR
        cost = rng.choice([None, 0.0, 0.25, 7.5, 19.99, 40.0, -30.0])
        project = rng.choice([None, (None,), ("alpha",), ("beta",)])
        rows.append((project, (rng.choice(["cpu", "disk"]),), used, cost, landed, [("team", "a")]))
    return sorted(rows + rows[:20], key=lambda r: r[4])


def land(spark, rows, source, files):
    """Write ``rows`` as so many export files, in order."""
    size = -(-len(rows) // files)
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at : at + size], DDL).coalesce(1).write.mode("append").parquet(source)


def counted(df):
    return Counter(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("files", [1, 4])
def test_store_holds_exactly_the_export(spark, scratch, files):
    rows = export_rows(files)
    source, store, checkpoint = f"{scratch}/export", f"{scratch}/store", f"{scratch}/checkpoint"
    land(spark, rows[:200], source, files)
    day_store.store_billing_days(spark, source, store, checkpoint, max_files_per_trigger=2)
    land(spark, rows[200:], source, files)
    for _ in range(2):  # the second call finds nothing new
        stored = day_store.store_billing_days(spark, source, store, checkpoint, max_files_per_trigger=2)
        assert counted(stored.drop("usage_date")) == counted(spark.createDataFrame(rows, DDL))
    assert stored.where("usage_date != date(usage_start_time)").count() == 0


def test_batch_run_again_adds_nothing(spark, scratch, monkeypatch):
    rows = spark.createDataFrame(export_rows(7), DDL).withColumn("usage_date", F.to_date("usage_start_time"))
    early, late = rows.where("usage_date <= '2026-06-02'"), rows.where("usage_date > '2026-06-02'")
    assert day_store.add_batch(early, 0, scratch) and not day_store.add_batch(early, 0, scratch)
    with monkeypatch.context() as stopped:  # stops after its rows are written, before it is recorded
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            day_store.add_batch(late, 1, scratch)
    schema = rows.drop("usage_date").schema
    assert counted(day_store.read_days(spark, scratch, schema)) == counted(early)
    assert day_store.add_batch(late, 1, scratch)
    assert counted(day_store.read_days(spark, scratch, schema)) == counted(rows)
    assert day_store.days_since(spark, scratch, 0) == [dt.date(2026, 6, 3), dt.date(2026, 6, 4)]


def test_report_reads_two_days_and_says_the_same(spark, scratch):
    billing = spark.createDataFrame(export_rows(3), DDL)
    day_store.add_batch(billing.withColumn("usage_date", F.to_date("usage_start_time")), 0, scratch)
    run = dt.date(2026, 6, 5)
    two_days = day_store.read_report_days(spark, scratch, billing.schema, run)
    assert {f.split("usage_date=")[1][:10] for f in two_days.inputFiles()} >= {"2026-06-02", "2026-06-03"}
    plan = two_days._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "usage_date" in plan.split("PartitionFilters")[1].split("]")[0]
    opened = {r[0].split("usage_date=")[1][:10] for r in two_days.select(F.input_file_name()).distinct().collect()}
    assert opened == {"2026-06-02", "2026-06-03"}
    said = [counted(cost_report_backfill(nested_projection(b), run, run, "C1", thread_details=True)) for b in (two_days, billing)]
    assert said[0] == said[1] and len(said[0]) > 1


def plain_alerts(rows, limit):
    """The first crossing of each day and project, adding up one instant after another."""
    costs = defaultdict(lambda: defaultdict(float))
    for project, _, used, cost, landed, _ in rows:
        costs[used.date(), project and project[0]][landed] += cost or 0
    alerts = {}
    for key, by_time in costs.items():
        total = 0
        for landed in sorted(by_time):
            total += by_time[landed]
            if total > limit + 1e-9 and key not in alerts:
                due = ts(f"{key[0]} 09:00:00") + dt.timedelta(days=2)
                alerts[key] = (landed, round(total, 6), (due - landed) // HOUR)
        if key in alerts:
            alerts[key] += (round(total, 6),)
    return alerts


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_order_or_batches(spark, scratch, seed):
    rows = export_rows(seed)
    shuffled = random.Random(seed).sample(rows, len(rows))
    source = f"{scratch}/export"
    for part in (shuffled[:150], shuffled[150:]):  # a stop and a restart between them
        land(spark, part, source, 2)
        found = day_store.spend_limit_alerts(spark, source, f"{scratch}/state", f"{scratch}/checkpoint", 60.0, max_files_per_trigger=1)
    got = {
        (r.usage_date, r.project_id): (r.alert_time.astimezone(dt.timezone.utc), round(r.cost_at_alert, 6), r.lead_hours, round(r.final_cost, 6))
        for r in found.collect()
    }
    assert got == plain_alerts(rows, 60) and got


def test_late_credit_takes_an_alert_back(spark, scratch):
    def row(cost, landed):
        return (("alpha",), ("cpu",), ts("2026-06-01 00:00:00"), cost, ts(landed), [])

    source = f"{scratch}/export"
    counts = []
    for rows in ([row(101.0, "2026-06-01 12:00:00")], [row(-5.0, "2026-06-01 11:00:00")], [row(5.0, "2026-07-09 00:00:00")]):
        land(spark, rows, source, 1)
        counts.append([(r.alert_time.astimezone(dt.timezone.utc), r.lead_hours) for r in
                       day_store.spend_limit_alerts(spark, source, f"{scratch}/state", f"{scratch}/checkpoint").collect()])
    assert counts == [[(ts("2026-06-01 12:00:00"), 45)], [], [(ts("2026-07-09 00:00:00"), -855)]]


def test_comparison_follows_the_store_day_by_day(spark, scratch, monkeypatch):
    rows = spark.createDataFrame(export_rows(5), DDL).withColumn("usage_date", F.to_date("usage_start_time"))
    schema, read = rows.drop("usage_date").schema, []
    compare_days = comparison.comparison_exact

    def watched(items, *args, **kwargs):
        read.append({r[0].split("usage_date=")[1][:10] for r in items.select(F.input_file_name()).distinct().collect()})
        return compare_days(items, *args, **kwargs)

    monkeypatch.setattr(comparison, "comparison_exact", watched)
    landed = ["usage_date <= '2026-06-03' and cost > 0", "usage_date = '2026-06-04'", "usage_date <= '2026-06-03' and (cost <= 0 or cost is null)"]
    for batch, part in enumerate(landed):
        day_store.add_batch(rows.where(part), batch, f"{scratch}/days")
        for _ in range(2):  # nothing is left to do the second time
            found = comparison.merge_stored_days(spark, f"{scratch}/days", schema, f"{scratch}/comparison")
    items = nested_projection(rows)
    assert counted(found) == counted(report_series(items, dt.date(2026, 6, 1), dt.date(2026, 6, 5)).select(*found.columns))
    assert len(read) == 3 and read[1] == {"2026-06-03", "2026-06-04"}
