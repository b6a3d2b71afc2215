"""The golden case: hand-derived comparison, tables and messages for 2024-01-17."""

import datetime as dt
import json

import pytest
from conftest import billing_frame
from costlens.operators.compare import day_over_day_join
from costlens.operators.ranking import comparison_order
from costlens.plans.messages import report_inputs, report_messages
from costlens.plans.render import project_detail_tables, project_table, sku_table
from costlens.sources.billing import nested_projection

RUN = dt.date(2024, 1, 17)

GOLDEN = [
    ("alpha", "Compute", "2024-01-15 00:00:00", 100.0),
    ("alpha", "Compute", "2024-01-15 23:59:59.999999", 12.5),
    ("alpha", "Compute", "2024-01-14 00:00:00", 100.0),
    ("alpha", "Compute", "2024-01-16 00:00:00", 999.0),
    ("alpha", "Compute", "2024-01-13 23:59:59.999999", 999.0),
    ("alpha", "Storage", "2024-01-15 12:00:00", 20.0),
    ("alpha", "Retired", "2024-01-14 12:00:00", 50.0),
    ("alpha", "Refunded", "2024-01-15 12:00:00", 5.0),
    ("alpha", "Refunded", "2024-01-15 13:00:00", -5.0),
    ("alpha", "Refunded", "2024-01-14 12:00:00", 30.0),
    ("beta", "Storage", "2024-01-15 12:00:00", 63.0),
    ("beta", "Storage", "2024-01-14 12:00:00", 40.0),
    ("beta", "Network", "2024-01-15 12:00:00", 10.0),
    ("beta", "Network", "2024-01-14 12:00:00", -5.0),
    ("beta", "Logging", "2024-01-15 12:00:00", 2.675),
    ("beta", "Logging", "2024-01-14 12:00:00", 0.0),
    ("beta", "Adjust", "2024-01-15 12:00:00", -0.001),
    (None, "Support", "2024-01-15 12:00:00", 8.0),
    (None, "Support", "2024-01-14 12:00:00", 8.0),
]

SKU_TABLE = """SKU      Cost    Delta
----------------------
Compute  112.50    12%
Storage   83.00   108%
Network   10.00    N/A
Support    8.00    N/A
Logging    2.67    N/A
Adjust    -0.00    N/A
----------------------
OVERALL  216.17    60%"""

PROJECT_TABLE = """Project  Cost    Delta
----------------------
alpha    132.50    32%
beta      75.67   116%
None       8.00    N/A"""

DETAIL = {
    "alpha": """SKU      Cost    Delta
----------------------
Compute  112.50    13%
Storage   20.00    N/A
----------------------
TOTAL    132.50    32%""",
    "beta": """SKU      Cost   Delta
---------------------
Storage  63.00    57%
Network  10.00  -300%
Logging   2.67    N/A
Adjust   -0.00    N/A
---------------------
TOTAL    75.67   116%""",
    None: """SKU      Cost  Delta
--------------------
Support  8.00    N/A
--------------------
TOTAL    8.00    N/A""",
}


@pytest.fixture(scope="module")
def items(spark):
    return nested_projection(billing_frame(spark, GOLDEN))


def test_comparison_in_report_order(items):
    ranked = comparison_order(day_over_day_join(items, RUN)).orderBy("rank").collect()
    got = [(r.project_id, r.sku, r.cost, r.baseline_cost, r.delta_pct, r.rank) for r in ranked]
    assert got == [
        (None, "Support", 8.0, None, None, 1),
        ("alpha", "Compute", 112.5, 100.0, 13, 2),
        ("alpha", "Storage", 20.0, None, None, 3),
        ("alpha", "Refunded", 0.0, 30.0, -100, 4),
        ("beta", "Storage", 63.0, 40.0, 57, 5),
        ("beta", "Network", 10.0, -5.0, -300, 6),
        ("beta", "Logging", 2.675, 0.0, None, 7),
        ("beta", "Adjust", -0.001, None, None, 8),
    ]


def test_tables_match_byte_for_byte(items):
    lines, days = report_inputs(items, RUN, RUN)
    assert sku_table(lines, days).first().text == SKU_TABLE
    assert project_table(lines, days).first().text == PROJECT_TABLE
    details = {r.project_id: r.text for r in project_detail_tables(lines).collect()}
    assert details == DETAIL


@pytest.mark.parametrize("breakdown", [False, True])
@pytest.mark.parametrize("details", [False, True])
def test_messages_for_every_switch_setting(items, breakdown, details):
    lines, days = report_inputs(items, RUN, RUN)
    rows = report_messages(lines, days, "C123", "Cost report", breakdown, details).orderBy("seq").collect()
    assert len(rows) == (4 if details else 1)
    summary = json.loads(rows[0].payload)
    assert set(summary) == {"channel", "blocks", "text"}
    assert summary["channel"] == "C123" and summary["text"] == "Cost report"
    blocks = summary["blocks"]
    assert blocks[0] == {"type": "context", "elements": [{"type": "mrkdwn", "text": "*Date:* 2024-01-15"}]}
    assert blocks[1] == {"type": "section", "text": {"type": "mrkdwn", "text": "```\n" + SKU_TABLE + "\n```"}}
    assert len(blocks) == (3 if breakdown else 2)
    if breakdown:
        assert blocks[2]["text"]["text"] == "```\n" + PROJECT_TABLE + "\n```"
    assert rows[0].parent_seq is None
    if details:
        heads = [json.loads(r.payload)["blocks"][0]["text"] for r in rows[1:]]
        assert heads == [
            {"type": "plain_text", "text": f"Project: {p}", "emoji": True} for p in ("alpha", "beta", "None")
        ]
        assert [r.seq for r in rows[1:]] == [1, 2, 3]
        assert all(r.parent_seq == 0 for r in rows[1:])
        tables = [json.loads(r.payload)["blocks"][1]["text"]["text"] for r in rows[1:]]
        assert tables == ["```\n" + DETAIL[p] + "\n```" for p in ("alpha", "beta", None)]


def test_timestamps_without_zone_are_taken_as_utc(spark):
    rows = [((p,) if p else None, (s,), dt.datetime.fromisoformat(t), c) for p, s, t, c in GOLDEN]
    raw = spark.createDataFrame(
        rows, "project struct<id:string>, sku struct<description:string>, usage_start_time timestamp_ntz, cost double"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines, days = report_inputs(nested_projection(raw), RUN, RUN)
        assert sku_table(lines, days).first().text == SKU_TABLE
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
