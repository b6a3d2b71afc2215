"""Every job with a reference statement gives exactly that statement's rows.

The statements run in DuckDB over the same Parquet tables, registered as views
under their names. Money is compared to six decimals, the precision of the
export; everything else exactly.
"""

import datetime as dt
import math
import os
import re

import duckdb
import pytest

from costlens import jobs

TABLES = ["billing_export", "sku_catalog", "report_requests"]

# Jobs whose statement is shared with another query of the same result.
SHARED = {
    "incremental_daily_cost": "DAILY_COST_SQL",
    "streaming_comparison": "REPORT_SERIES_SQL",
    "comparison_history_merge": "REPORT_SERIES_SQL",
    "daily_run_replay": "AS_OF_RUN_SQL",
    "report_as_of_run": "AS_OF_RUN_SQL",
}


def _pairs(module):
    names = [n[: -len("_job")] for n in dir(module) if n.endswith("_job")]
    out = []
    for name in sorted(names):
        const = SHARED.get(name, name.upper() + "_SQL")
        if hasattr(module, const):
            out.append((name, const))
    return out


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_every_statement_is_exercised():
    consts = {n for n in dir(jobs) if re.fullmatch(r"[A-Z_]+_SQL", n)}
    used = {c for _, c in _pairs(jobs)}
    fragments = {"ITEMS_SQL", "SPAN_SQL", "DAILY_SQL", "COMPARISON_SQL", "LINES_SQL", "DAYS_SQL",
                 "LATEST_BOUNDS_SQL", "ALL_BOUNDS_SQL", "DISTINCT_ROWS_SQL"}
    assert consts - fragments <= used
