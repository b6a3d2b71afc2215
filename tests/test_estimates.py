"""Approximate overviews meet their error bounds; models flag and forecast sensibly."""

import datetime as dt
import math
import os
import random

import pandas as pd
import pytest

from conftest import billing_frame
from costlens import jobs
from costlens.operators import approx, models
from costlens.sources.billing import nested_projection


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    items = jobs.items(spark, os.path.join(data_dir, "sf0.01"))
    pdf = items.toPandas()
    pdf["usage_date"] = pd.to_datetime(pdf["usage_start_time"], utc=True).dt.date
    return items, pdf


def test_distinct_skus_estimate(lines):
    items, pdf = lines
    est = approx.approx_distinct_skus_per_project(items).toPandas()
    exact = pdf.groupby(["usage_date", "project_id"], dropna=False)["sku"].nunique().rename("exact").reset_index()
    merged = est.merge(exact, on=["usage_date", "project_id"], how="outer")
    assert len(merged) == len(est) == len(exact)
    small = merged[merged.exact < 20]
    assert (small.skus_estimate == small.exact).all()
    big = merged[merged.exact >= 20]
    if len(big):
        rel = (big.skus_estimate - big.exact).abs() / big.exact
        assert (rel <= 0.10).mean() >= 0.95
        assert math.sqrt((rel ** 2).mean()) <= 0.05


def test_cost_quantiles_within_one_percent_of_rank(lines):
    items, pdf = lines
    got = approx.approx_cost_quantiles(items).toPandas()
    costs = pdf[pdf.cost.notna()]
    groups = {k: sorted(g.cost) for k, g in costs.groupby(["usage_date", "project_id"], dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples():
        key = (r.usage_date, r.project_id if isinstance(r.project_id, str) else float("nan"))
        values = next(v for k, v in groups.items() if k[0] == r.usage_date and (k[1] == r.project_id or (
            not isinstance(k[1], str) and not isinstance(r.project_id, str))))
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, key
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_top_skus(lines):
    items, pdf = lines
    got = approx.approx_top_skus(items, 30).toPandas()
    pdf = pdf.assign(label=pdf.sku.fillna("None").str.slice(0, 45))
    exact = pdf.groupby("label")["cost"].sum().sort_values(ascending=False)
    kth = exact.iloc[29]
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and len(got) <= 30
    for r in got.itertuples():
        assert r.cost_estimate == pytest.approx(exact[r.sku_label], rel=0.01)
    must = set(exact[exact > 1.02 * kth].index)
    assert must <= set(got.sku_label)


def test_sampled_daily_total_covers_truth(spark, data_dir):
    items = jobs.items(spark, os.path.join(data_dir, "sf0.1"))
    est = approx.sampled_daily_total(items, 0.01).toPandas()
    pdf = items.select("usage_start_time", "cost").toPandas()
    pdf["usage_date"] = pd.to_datetime(pdf["usage_start_time"], utc=True).dt.date
    exact = pdf.groupby("usage_date")["cost"].sum()
    inside = [abs(r.total_estimate - exact[r.usage_date]) <= 3 * r.std_error for r in est.itertuples()]
    assert len(inside) >= 80 and sum(inside) / len(inside) >= 0.99


def _series(start, days, cost_of):
    rows = []
    for i in range(days):
        day = start + dt.timedelta(days=i)
        cost = cost_of(i, day)
        if cost is not None:
            rows.append(("proj", "sku", f"{day.isoformat()} 10:00:00", cost))
    return rows


def test_anomaly_flags_a_spike_and_not_the_noise(spark):
    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    rows = _series(start, 40, lambda i, d: 100.0 if i == 39 else 10.0 + rng.uniform(-0.5, 0.5))
    rows += [("calm", "sku", f"{(start + dt.timedelta(days=i)).isoformat()} 10:00:00", 10.0 + rng.uniform(-0.5, 0.5))
             for i in range(40)]
    items = nested_projection(billing_frame(spark, rows))
    scored = models.cost_anomaly_model(items, start + dt.timedelta(days=30), start + dt.timedelta(days=39)).collect()
    flagged = {(r.project_id, r.report_date) for r in scored if r.is_anomaly}
    assert flagged == {("proj", start + dt.timedelta(days=39))}


def test_forecast_beats_naive_on_held_out_days(spark):
    rng = random.Random(11)
    start = dt.date(2024, 1, 1)
    rows = _series(start, 120, lambda i, d: 20.0 + (15.0 if d.weekday() == 0 else 0.0) + rng.gauss(0, 1.0))
    items = nested_projection(billing_frame(spark, rows))
    fc = models.daily_cost_forecast(items).toPandas().sort_values("forecast_date")
    held = fc[fc.forecast_date > start + dt.timedelta(days=91)].dropna(subset=["actual_cost"])
    assert len(held) == 28
    model_err = (held.forecast_cost - held.actual_cost).abs().mean()
    actual = fc.set_index("forecast_date").actual_cost
    naive = [actual.get(d - dt.timedelta(days=1)) for d in held.forecast_date]
    naive_err = sum(abs(n - a) for n, a in zip(naive, held.actual_cost)) / len(naive)
    assert model_err < naive_err
    last = fc.iloc[-1]
    assert last.forecast_date == start + dt.timedelta(days=120) and pd.isna(last.actual_cost)
    assert (held.lower <= held.upper).all()
