"""Properties over generated billing rows: rollups agree, the series equals daily runs, layout is order-free."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import billing_frame
from costlens.operators.compare import day_over_day_join, report_series
from costlens.operators.rollup import rollup_levels_exact
from costlens.plans.messages import report_inputs
from costlens.plans.render import project_detail_tables, sku_table
from costlens.sources.billing import nested_projection

DAYS = [dt.date(2024, 1, 12) + dt.timedelta(days=i) for i in range(4)]

line = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["x", "y", "Y", "x ", "z" * 46, "z" * 45 + "q", None]),
    st.integers(min_value=0, max_value=3),
    st.sampled_from(["00:00:00", "12:30:00", "23:59:59.999999"]),
    st.sampled_from([0.0, 1.5, -2.25, 0.001, 0.1, 0.2, -0.3, 100.0, None]),
)
cases = st.lists(line, min_size=0, max_size=25)
slow = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_rows(case):
    return [(p, s, f"{DAYS[d].isoformat()} {t}", c) for p, s, d, t, c in case]


@slow
@given(cases)
def test_rollup_levels_agree(spark, case):
    items = nested_projection(billing_frame(spark, to_rows(case)))
    lines, days = report_inputs(items, DAYS[0] + dt.timedelta(days=2), DAYS[-1] + dt.timedelta(days=2))
    sums = (
        rollup_levels_exact(lines, days)
        .groupBy("report_date")
        .pivot("level", ["sku", "project", "overall"])
        .agg(F.sum("cost"))
        .collect()
    )
    assert len(sums) == len(DAYS)
    for r in sums:
        overall = r["overall"]
        assert (r["sku"] or 0) == (r["project"] or 0) == overall


@slow
@given(cases)
def test_series_equals_each_daily_run(spark, case):
    items = nested_projection(billing_frame(spark, to_rows(case)))
    series = {tuple(r) for r in report_series(items, DAYS[1], DAYS[-1]).collect()}
    daily = set()
    for day in DAYS[1:]:
        daily |= {tuple(r) for r in day_over_day_join(items, day + dt.timedelta(days=2)).collect()}
    assert series == daily


@slow
@given(cases)
def test_row_order_and_partitioning_change_nothing(spark, case):
    raw = billing_frame(spark, to_rows(case))
    shuffled = billing_frame(spark, list(reversed(to_rows(case)))).repartition(5)
    out = []
    for frame in (raw, shuffled):
        lines, days = report_inputs(nested_projection(frame), DAYS[-1] + dt.timedelta(days=2), DAYS[-1] + dt.timedelta(days=2))
        tables = sorted(r.text for r in sku_table(lines, days).collect())
        details = sorted((r.project_id or "", r.text) for r in project_detail_tables(lines).collect())
        out.append((tables, details))
    assert out[0] == out[1]


def _brute_project_shares(case):
    """Project totals and shares per report day, straight from the report's rules."""
    from decimal import Decimal

    def day_sums(day):
        sums = {}
        for p, s, d, _, c in case:
            if DAYS[d] != day:
                continue
            prev = sums.get((p, s))
            if c is None:
                sums[(p, s)] = prev
            else:
                sums[(p, s)] = (prev or Decimal(0)) + Decimal(repr(c))
        return sums

    out = {}
    for day in DAYS:
        cur, base = day_sums(day), day_sums(day - dt.timedelta(days=1))
        projects = {}
        for (p, s), cost in cur.items():
            if cost is None or cost == 0:
                continue
            b = base.get((p, s)) if p is not None and s is not None else None
            c0, b0 = projects.get(p, (Decimal(0), Decimal(0)))
            projects[p] = (c0 + cost, b0 + (b or Decimal(0)))
        day_cost = sum((c for c, _ in projects.values()), Decimal(0))
        day_change = sum((c - b for c, b in projects.values()), Decimal(0))
        for p, (c, b) in projects.items():
            out[(day, p)] = (
                float(c),
                float(b),
                float(c) / float(day_cost) if day_cost != 0 else None,
                float(c - b) / float(day_change) if day_change != 0 else None,
            )
    return out


@slow
@given(cases)
def test_project_shares_match_brute_force(spark, case):
    from costlens.operators.rollup import project_cost_share

    items = nested_projection(billing_frame(spark, to_rows(case)))
    lines, _ = report_inputs(items, DAYS[0] + dt.timedelta(days=2), DAYS[-1] + dt.timedelta(days=2))
    got = {
        (r.report_date, r.project_id): (r.cost, r.baseline_cost, r.cost_share, r.change_share)
        for r in project_cost_share(lines).collect()
    }
    want = _brute_project_shares(case)
    assert set(got) == set(want)
    for key, values in want.items():
        for g, w in zip(got[key], values):
            assert (g is None and w is None) or abs(g - w) < 1e-9 * max(1.0, abs(w))
