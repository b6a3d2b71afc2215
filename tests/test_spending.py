"""Spend by month, team, price list, cause and dimension, against results worked out by hand."""

import datetime as dt

import pytest
from conftest import ts

from costlens.operators import spending

DDL = """project struct<id:string>, sku struct<id:string,description:string>, service struct<description:string>, location struct<region:string>,
  usage struct<amount:double,unit:string>, labels array<struct<key:string,value:string>>, usage_start_time timestamp, usage_end_time timestamp, export_time timestamp,
  cost double, cost_type string"""


def billing(spark, *rows):
    """Billing rows from dicts; what a dict leaves out has a plain value."""
    made = []
    for row in rows:
        r = {"project": "p", "sku": "cpu", "service": "vm", "region": "eu", "amount": 1.0, "unit": "h", "labels": [], "exported": None, "until": None, "type": "regular"} | row
        used = ts(r["at"] if " " in r["at"] else r["at"] + " 10:00:00")
        exported = ts(r["exported"]) if r["exported"] else used
        made.append(((r["project"],), (r["sku"], r["sku"]), (r["service"],), (r["region"],), (r["amount"], r["unit"]), r["labels"], used, ts(r["until"]) if r["until"] else used, exported, r["cost"], r["type"]))
    return spark.createDataFrame(made, DDL)


def day(text):
    return dt.date.fromisoformat(text)


def test_month_to_date_meets_a_shorter_month(spark):
    rows = [("2026-01-30", 4.0), ("2026-01-31", 6.0), ("2026-02-01", 1.0), ("2026-02-28", 2.0), ("2026-03-01", 9.0), ("2026-03-31", None)]
    found = spending.month_to_date_spend(billing(spark, *[{"at": d, "cost": c} for d, c in rows], {"at": "2026-03-02", "cost": 5.0, "project": None}))
    by_day = {(r.project_id, r.usage_date): tuple(r)[2:] for r in found.collect()}
    assert len(by_day) == 2 * 61
    assert by_day["p", day("2026-01-31")] == (10.0, 0.0, None)
    assert by_day["p", day("2026-02-27")] == (1.0, 0.0, None)
    assert by_day["p", day("2026-02-28")] == (3.0, 0.0, None)  # January 28, not its last day
    assert by_day["p", day("2026-03-01")] == (9.0, 1.0, 800)
    assert [by_day["p", day(f"2026-03-{d}")] for d in (28, 29, 31)] == [(9.0, 3.0, 200)] * 3
    assert by_day[None, day("2026-03-01")] == (0.0, 0.0, None) and by_day[None, day("2026-03-31")] == (5.0, 0.0, None)


def test_chargeback_parts_add_up(spark):
    def labelled(value, cost, **more):
        return {"at": "2026-06-05", "cost": cost, "labels": [("env", "x"), ("team", value), ("team", "second")], **more}

    rows = [labelled(" a ", 1.0), labelled("b", 2.0), labelled("c", -4.0), labelled("A", 0.0), labelled("  ", 5.0), labelled(None, 4.0)]
    rows += [{"at": "2026-06-09", "cost": 1.0}, {"at": "2026-06-09", "cost": 3.0, "project": None}, labelled("c", -1.0, project=None)]
    found = {(r.project_id, r.team): (r.direct_cost, r.shared_cost, r.total_cost) for r in spending.team_chargeback(billing(spark, *rows)).collect()}
    third = pytest.approx(10 / 3)
    assert found == {
        ("p", "a"): (1.0, third, pytest.approx(13 / 3)), ("p", "b"): (2.0, pytest.approx(20 / 3), pytest.approx(26 / 3)),
        ("p", "c"): (-4.0, 0.0, -4.0), ("p", "A"): (0.0, 0.0, 0.0), (None, None): (3.0, 0.0, 3.0), (None, "c"): (-1.0, 0.0, -1.0),
    }


def test_lag_sees_rows_exported_before_the_run(spark):
    rows = [("2026-06-02 08:59:59", 6.0), ("2026-06-02 09:00:00", 3.0), ("2026-06-03 09:00:00", -1.0), ("2026-06-30 00:00:00", 2.0)]
    rows = [{"at": "2026-06-01", "cost": c, "exported": e} for e, c in rows] + [{"at": "2026-06-29", "cost": 50.0}]
    found = [tuple(r) for r in spending.report_lag_choice(billing(spark, *rows), 3).orderBy("lag_days").collect()]
    assert found == [(1, 1, 3, 4.0, 0.4, 0.4), (2, 1, 2, 1.0, 0.1, 0.1), (3, 1, 1, 2.0, 0.2, 0.2)]
    assert [tuple(r) for r in spending.report_lag_choice(billing(spark, rows[-1]), 1).collect()] == [(1, 0, 0, 0.0, None, None)]


def test_rerating_prices_only_what_fits_the_list(spark):
    catalog = spark.createDataFrame([("cpu", "h", 0.5), ("disk", "gb", 2.0)], "sku_id string, usage_unit string, unit_price double")
    rows = [{"cost": 3.0, "amount": 4.0}, {"cost": 1.0, "unit": "s"}, {"cost": 1.0, "type": "tax"}, {"cost": None}, {"cost": 1.5, "amount": None},
            {"cost": 7.0, "sku": "gone"}, {"cost": 2.0, "sku": None}]
    found = {r.sku_id: tuple(r)[2:] for r in spending.usage_rerating(billing(spark, *[{"at": "2026-06-01", **r} for r in rows]), catalog).collect()}
    assert found == {"cpu": (1, 4, 3.0, 2.0, 1.0, 3.5), "gone": (0, 1, 0.0, 0.0, 0.0, 7.0), None: (0, 1, 0.0, 0.0, 0.0, 2.0)}


def test_bridge_leads_from_baseline_to_spend(spark):
    old = [("cpu", 10.0, 5.0), ("disk", 4.0, 1.0), ("flat", 2.0, 0.0)]
    new = [("cpu", 24.0, 8.0), ("net", 3.0, 1.0), ("flat", 5.0, 7.0)]
    rows = [{"at": d, "sku": s, "cost": c, "amount": q} for d, part in (("2026-06-01", old), ("2026-06-02", new)) for s, c, q in part]
    found = {r.report_date: tuple(r)[2:] for r in spending.spend_change_bridge(billing(spark, *rows)).collect()}
    # baseline, started, stopped, usage (10 * 8 / 5 - 10), rate (24 - 16), other, spend
    assert found == {day("2026-06-01"): (0.0, 16.0, 0.0, 0.0, 0.0, 0.0, 16.0), day("2026-06-02"): (16.0, 3.0, -4.0, 6.0, 8.0, 3.0, 32.0)}


def test_cube_tells_totals_from_missing_values(spark):
    rows = [{"cost": 1.0}, {"cost": 2.0, "region": None}, {"cost": None, "project": None, "service": "db"}]
    found = spending.daily_spend_cube(billing(spark, *[{"at": "2026-06-01", **r} for r in rows])).drop("usage_date").collect()
    by_key = {tuple(r)[:6]: (r["rows"], r["cost"]) for r in found}
    assert len(by_key) == len(found)
    assert by_key[True, None, True, None, True, None] == (3, 3.0)
    assert by_key[True, None, True, None, False, None] == (1, 2.0)
    assert by_key[False, None, True, None, True, None] == (1, None)
    assert by_key[False, "p", False, "vm", False, "eu"] == (1, 1.0)
    for flags in {k[::2] for k in by_key}:
        assert sum(n for k, (n, _) in by_key.items() if k[::2] == flags) == 3


def test_stretches_end_where_a_day_costs_nothing(spark):
    costs = {"2026-06-01": 1.0, "2026-06-02": 2.0, "2026-06-03": 0.0, "2026-06-05": 4.0, "2026-06-06": -1.0}
    rows = [{"at": d, "cost": c} for d, c in costs.items()] + [{"at": "2026-06-02", "cost": 3.0, "project": None}, {"at": "2026-06-01", "cost": None, "sku": "x"}]
    found = sorted((tuple(r) for r in spending.running_services(billing(spark, *rows)).collect()), key=str)
    assert found == sorted([
        ("p", "cpu", day("2026-06-01"), day("2026-06-02"), 2, 3.0, None, False), ("p", "cpu", day("2026-06-05"), day("2026-06-06"), 2, 3.0, 2, True),
        (None, "cpu", day("2026-06-02"), day("2026-06-02"), 1, 3.0, None, False),
    ], key=str)


def test_cost_is_spread_over_the_time_it_covers(spark):
    rows = [{"at": "2026-06-01 18:00:00", "until": "2026-06-03 06:00:00", "cost": 36.0}, {"at": "2026-06-02 00:00:00", "until": "2026-06-03 00:00:00", "cost": 1.0},
            {"at": "2026-06-05 12:00:00", "until": "2026-06-05 11:00:00", "cost": 2.0}, {"at": "2026-06-05 23:00:00", "until": "2026-06-06 01:00:00", "cost": None}]
    found = {r.usage_date.day: (r.reported_cost, r.spread_cost) for r in spending.spread_daily_cost(billing(spark, *rows)).collect()}
    assert found == {1: (36.0, 6.0), 2: (1.0, 25.0), 3: (0.0, 6.0), 5: (2.0, 2.0), 6: (0.0, 0.0)}


def test_estimate_knows_only_what_had_landed(spark):
    rows = [
        {"at": "2026-06-01", "cost": 60.0, "exported": "2026-06-02 08:59:59"},
        {"at": "2026-06-01", "cost": 20.0, "exported": "2026-06-02 09:00:00"},  # a moment late for its own morning
        {"at": "2026-06-01", "cost": 40.0, "exported": "2026-06-03 09:00:00"},  # too late for the next day to learn from
        {"at": "2026-06-02", "cost": 30.0, "exported": "2026-06-02 12:00:00"},
        {"at": "2026-06-02", "cost": None, "exported": "2026-06-02 12:00:00"},
        {"at": "2026-06-29", "cost": 9.0, "exported": "2026-07-20 00:00:00"},
        {"at": "2026-06-30", "cost": 6.0, "exported": "2026-06-30 12:00:00"},
        {"at": "2026-07-01", "cost": 6.0, "exported": "2026-07-01 12:00:00"},
    ]
    found = {r.usage_date: tuple(r)[1:] for r in spending.next_morning_estimate(billing(spark, *rows)).collect()}
    assert found == {
        day("2026-06-01"): (60.0, None, None, 120.0),
        day("2026-06-02"): (30.0, 0.75, 40.0, 30.0),
        day("2026-06-29"): (0.0, 0.6, 0.0, 9.0),  # June 1 is 28 days before: 90 of 150
        day("2026-06-30"): (6.0, 1.0, 6.0, 6.0),  # only June 2 is left
        day("2026-07-01"): (6.0, 1.0, 6.0, 6.0),
    }


def test_level_shift_is_the_best_cut(spark):
    rows = [{"at": f"2026-06-{d:02}", "cost": 10.0 if d < 9 else 30.0} for d in range(1, 17)]
    rows += [{"at": f"2026-06-{d:02}", "cost": 5.0, "project": "flat"} for d in range(1, 17)]
    rows += [{"at": "2026-06-08", "cost": 16.0, "project": None}, {"at": "2026-06-09", "cost": 16.0, "project": None}]
    export = billing(spark, *rows)
    found = {r.project_id: tuple(r)[1:] for r in spending.cost_level_shifts(export).collect()}
    assert set(found) == {"p", None}
    assert found["p"] == (day("2026-06-09"), 10.0, 30.0, pytest.approx(1.0))
    # Cuts after 7 and after 9 days are equally good; the earlier one counts.
    assert found[None] == (day("2026-06-08"), 0.0, pytest.approx(32 / 9), pytest.approx((32 / 9) ** 2 * 7 * 9 / 16 / 448))
    assert spending.cost_level_shifts(export, day("2026-06-01"), day("2026-06-13")).count() == 0


def test_commitment_is_paid_in_every_hour(spark):
    def used(sku, hour, amount, **more):
        return {"sku": sku, "at": f"2026-06-01 {hour:02}:30:00", "amount": amount, "cost": 1.0, **more}

    rows = [used("steady", h, 4.0 if h < 8 else 10.0) for h in range(10)]
    rows += [used("steady", 9, 5.0, project="q"), used("steady", 9, 99.0, unit="GB"), used("steady", 9, None)]
    rows += [used("rare", h, 6.0) for h in range(7)] + [used("gone", 1, 6.0), used("unknown", 1, 6.0), used("free", 1, 6.0)]
    listed = [("steady", "h", 2.0, False), ("rare", "h", 1.0, False), ("gone", "h", 1.0, True), ("free", "h", 0.0, False)]
    catalog = spark.createDataFrame(listed, "sku_id string, usage_unit string, unit_price double, retired boolean")
    found = {r.sku_id: tuple(r)[1:] for r in spending.commitment_plan(billing(spark, *rows), catalog).collect()}
    assert found == {
        "steady": (4.0, 2 * 57.0, pytest.approx(2 * (0.7 * 4 * 10 + 6 + 11))),
        "rare": (0.0, 42.0, 42.0),  # used in 7 of 10 hours: a commitment costs just as much
        "free": (0.0, 0.0, 0.0),
    }
