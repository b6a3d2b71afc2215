"""Rules of the report that the golden case does not reach."""

import datetime as dt
import json

from conftest import billing_frame
from costlens.operators.compare import report_series
from costlens.operators.ranking import project_ranking, project_sku_ranking, sku_ranking
from costlens.operators.rollup import project_cost_share, project_rollup_exact, sku_rollup_exact
from costlens.plans.messages import report_inputs, report_messages
from costlens.plans.render import column_widths, project_detail_tables, project_table, sku_table
from costlens.sources.billing import nested_projection
from costlens.sources.outbox import read_outbox, write_outbox

RUN = dt.date(2024, 1, 17)
DAY = "2024-01-15 12:00:00"
BASE = "2024-01-14 12:00:00"


def report(spark, rows):
    items = nested_projection(billing_frame(spark, rows))
    return report_inputs(items, RUN, RUN)


def test_null_sku_is_labelled_none_and_all_null_pair_is_dropped(spark):
    lines, _ = report(spark, [("p", None, DAY, 1.0), ("p", "Empty", DAY, None)])
    got = [(r.sku, r.sku_label) for r in lines.collect()]
    assert got == [(None, "None")]


def test_labels_sharing_45_characters_merge_only_in_the_sku_table(spark):
    stem = "x" * 45
    lines, days = report(spark, [("p", stem + "A", DAY, 3.0), ("p", stem + "B", DAY, 2.0)])
    by_sku = sku_rollup_exact(lines).collect()
    assert [(r.sku_label, float(r.cost)) for r in by_sku] == [(stem, 5.0)]
    detail = project_detail_tables(lines).first().text.split("\n")
    assert [line.split()[0] for line in detail[2:4]] == [stem, stem]


def test_label_counts_code_points(spark):
    emoji = "\U0001F600" * 46
    lines, _ = report(spark, [("p", emoji, DAY, 1.0)])
    assert lines.first().sku_label == "\U0001F600" * 45


def test_ties_follow_first_appearance_then_text(spark):
    lines, _ = report(spark, [("a", "z", DAY, 5.0), ("b", "y", DAY, 5.0)])
    projects = project_ranking(project_rollup_exact(lines)).orderBy("rank").collect()
    assert [r.project_id for r in projects] == ["a", "b"]
    skus = sku_ranking(sku_rollup_exact(lines)).orderBy("rank").collect()
    assert [r.sku_label for r in skus] == ["z", "y"]


def test_detail_rows_sort_on_unrounded_cost(spark):
    lines, _ = report(spark, [("p", "a", DAY, 1.001), ("p", "b", DAY, 1.004)])
    ranked = project_sku_ranking(lines).orderBy("rank").collect()
    assert [r.sku for r in ranked] == ["b", "a"]
    text = project_detail_tables(lines).first().text.split("\n")
    assert text[2].startswith("b") and text[3].startswith("a") and "1.00" in text[2] and "1.00" in text[3]


def test_cap_is_thirty_rows_and_hidden_rows_set_widths(spark):
    rows = [("p", f"s{i:02d}", DAY, float(i)) for i in range(2, 36)] + [("p", "cheapest-with-a-long-name", DAY, 1.0)]
    lines, days = report(spark, rows)
    text = sku_table(lines, days).first().text.split("\n")
    assert len(text) == 34
    width = len("cheapest-with-a-long-name")
    assert text[0].startswith("SKU" + " " * (width - 3) + "  ")
    footer = text[-1]
    assert footer.split() == ["OVERALL", "630.00", "N/A"]
    assert footer[: width + 2] == "OVERALL".ljust(width) + "  "
    # the cost column is five wide ("35.00"); the footer's "630.00" overflows it by one
    assert len(text[2]) + 1 == len(footer)
    widths = column_widths(lines, days).first()
    assert (widths.w_label, widths.w_cost, widths.w_delta) == (width, 5, 5)


def test_project_table_and_replies_with_many_projects(spark):
    rows = [(f"proj-{i:02d}", "s", DAY, float(i + 1)) for i in range(35)]
    lines, days = report(spark, rows)
    assert len(project_table(lines, days).first().text.split("\n")) == 32
    msgs = report_messages(lines, days, "C1", project_breakdown=True, thread_details=True)
    assert msgs.where("seq > 0").count() == 35


def test_large_delta_widens_its_column_and_pads_the_header(spark):
    lines, days = report(spark, [("p", "s", DAY, 100.0), ("p", "s", BASE, 0.01)])
    text = sku_table(lines, days).first().text.split("\n")
    assert text[0].endswith("Delta  ")
    assert text[2].endswith("999900%")


def test_empty_day_still_has_a_summary_and_no_replies(spark):
    expected = "SKU  Cost  Delta\n----------------\n----------------\nOVERALL  0.00    N/A"
    for rows in ([("p", "s", "2024-01-01 00:00:00", 1.0)], [("p", "s", DAY, 0.0)]):
        lines, days = report(spark, rows)
        assert sku_table(lines, days).first().text == expected
        msgs = report_messages(lines, days, "C1", thread_details=True).collect()
        assert [m.seq for m in msgs] == [0]


def test_series_blanks_a_baseline_two_days_back(spark):
    items = nested_projection(billing_frame(spark, [("p", "s", "2024-01-13 12:00:00", 1.0), ("p", "s", DAY, 2.0)]))
    rows = report_series(items, dt.date(2024, 1, 13), dt.date(2024, 1, 15)).orderBy("report_date").collect()
    assert [(r.report_date.isoformat(), r.baseline_cost) for r in rows] == [("2024-01-13", None), ("2024-01-15", None)]


def test_outbox_rewrite_replaces_only_its_day(spark, scratch):
    items = nested_projection(billing_frame(spark, [("p", "s", DAY, 1.0), ("p", "s", BASE, 2.0)]))
    box = f"{scratch}/outbox"
    lines, days = report_inputs(items, RUN - dt.timedelta(days=1), RUN)
    write_outbox(report_messages(lines, days, "C1", thread_details=True), box)
    before = {(r.report_date, r.seq): r.payload for r in read_outbox(spark, box).collect()}
    one_lines, one_days = report_inputs(items, RUN, RUN)
    for _ in range(2):
        write_outbox(report_messages(one_lines, one_days, "C2", thread_details=True), box)
    after = {(r.report_date, r.seq): r.payload for r in read_outbox(spark, box).collect()}
    assert set(after) == set(before)
    day = dt.date(2024, 1, 15)
    assert all(json.loads(p)["channel"] == "C2" for (d, _), p in after.items() if d == day)
    assert all(after[k] == before[k] for k in after if k[0] != day)


def test_project_shares_add_up_and_offsetting_project_is_negative(spark):
    rows = [
        ("up", "a", DAY, 30.0), ("up", "a", BASE, 10.0),
        ("down", "b", DAY, 5.0), ("down", "b", BASE, 15.0),
        (None, "c", DAY, 15.0),
    ]
    lines, _ = report(spark, rows)
    got = {r.project_id: r for r in project_cost_share(lines).collect()}
    assert {k: r.change for k, r in got.items()} == {"up": 20.0, "down": -10.0, None: 15.0}
    assert got["up"].cost_share == 0.6 and got[None].cost_share == 0.3
    assert got["down"].change_share == -10.0 / 25.0
    assert abs(sum(r.change_share for r in got.values()) - 1.0) < 1e-12


def test_project_change_share_is_null_when_the_day_does_not_move(spark):
    rows = [("a", "x", DAY, 12.0), ("a", "x", BASE, 10.0), ("b", "y", DAY, 8.0), ("b", "y", BASE, 10.0)]
    lines, _ = report(spark, rows)
    got = project_cost_share(lines).collect()
    assert sorted((r.project_id, r.cost_share) for r in got) == [("a", 0.6), ("b", 0.4)]
    assert all(r.change_share is None for r in got)


def test_cost_type_billed_only_on_the_baseline_day_shows_zero_spend(spark):
    from pyspark.sql import functions as F

    from costlens.operators.audit import cost_type_spend_change

    rows = [("p", "a", DAY, 12.0), ("p", "a", BASE, 10.0), ("p", "tax", BASE, 3.0), (None, "b", DAY, 1.0)]
    types = {"a": "regular", "b": "regular", "tax": "tax"}
    mapping = F.create_map(*[F.lit(x) for kv in types.items() for x in kv])
    items = nested_projection(billing_frame(spark, rows)).withColumn("cost_type", mapping[F.col("sku")])
    got = {(r.report_date, r.cost_type): r for r in cost_type_spend_change(items, RUN, RUN).collect()}
    day = RUN - dt.timedelta(days=2)
    assert set(got) == {(day, "regular"), (day, "tax")}
    regular, tax = got[(day, "regular")], got[(day, "tax")]
    assert (regular.spend, regular.baseline_spend, regular.delta_pct) == (13.0, 10.0, 30)
    assert (tax.spend, tax.baseline_spend, tax.change, tax.delta_pct) == (0.0, 3.0, -3.0, -100)
    # The day's spend did not move (13 against 13), so no type has a share of its change.
    assert regular.change_share is None and tax.change_share is None


def test_export_gap_names_the_missing_day_and_the_run_it_spoils(spark):
    from costlens.operators.audit import export_gaps

    rows = [("p", "a", "2024-01-10 08:00:00", 1.0), ("p", "a", "2024-01-13 23:59:59", 2.0), ("p", "a", "2024-01-11 00:00:00", None)]
    got = [tuple(r) for r in export_gaps(nested_projection(billing_frame(spark, rows))).orderBy("usage_date").collect()]
    day = dt.date(2024, 1, 12)
    assert got == [(day, day, dt.date(2024, 1, 13))]


def test_export_gaps_of_an_empty_table_is_empty(spark):
    from costlens.operators.audit import export_gaps

    assert export_gaps(nested_projection(billing_frame(spark, []))).count() == 0
