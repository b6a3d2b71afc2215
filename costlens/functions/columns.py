"""Column expressions used across the report.

Each function returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and needs no Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.config import (
    DEFAULT_LAG_DAYS,
    LABEL_WIDTH,
    MONEY_TYPE,
    NO_DELTA_TEXT,
    NULL_TEXT,
    RUN_HOUR_UTC,
)

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usage_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp instant, whatever the session time zone.

    ``to_date`` would follow ``spark.sql.session.timeZone``; counting whole days
    of microseconds since the epoch does not.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant a UTC calendar day starts, as an aware datetime literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_start(day: Column | str, plus_hours: int = 0) -> Column:
    """The UTC instant of a date column's midnight, shifted by whole hours."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY + plus_hours * 3600)


def run_cutoff(report_date: Column | str, lag_days: int = DEFAULT_LAG_DAYS) -> Column:
    """When the scheduled run that reports on ``report_date`` fires: D at 09:00 UTC."""
    return day_start(report_date, lag_days * 24 + RUN_HOUR_UTC)


def report_dates(run_date: Column | str, lag_days: int = DEFAULT_LAG_DAYS) -> tuple[Column, Column]:
    """Report day and baseline day of a run date: D-2 and D-3 by default."""
    rd = _col(run_date)
    return F.date_sub(rd, lag_days), F.date_sub(rd, lag_days + 1)


def money(c: Column | str) -> Column:
    """Cost as an exact decimal, the form in which all sums are taken."""
    return _col(c).cast(MONEY_TYPE)


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def _pct_change(cost: Column, baseline: Column) -> Column:
    # Divide first, then multiply, on doubles: 63 against 40 gives 57.49999999999999.
    c = as_double(cost)
    b = as_double(baseline)
    return (c - b) / b * F.lit(100.0)


def line_delta_pct(cost: Column | str, baseline: Column | str) -> Column:
    """Percent change of one comparison line.

    NULL when the baseline is NULL or zero; halves round away from zero; a
    negative baseline flips the sign.
    """
    b = _col(baseline)
    return F.when(b != 0, F.round(_pct_change(_col(cost), b), 0)).cast("long")


def rollup_delta_pct(cost: Column | str, baseline: Column | str) -> Column:
    """Percent change of a total: NULL unless the baseline is positive; halves to even."""
    b = _col(baseline)
    return F.when(b > 0, F.bround(_pct_change(_col(cost), b), 0)).cast("long")


def baseline_or_zero(baseline: Column | str) -> Column:
    """A missing baseline counts as zero inside totals."""
    return F.coalesce(_col(baseline), F.lit(0))


def sku_label(sku: Column | str, width: int = LABEL_WIDTH) -> Column:
    """The first ``width`` code points of the SKU text, no trimming; NULL prints None."""
    return F.coalesce(F.substring(_col(sku), 1, width), F.lit(NULL_TEXT))


def cost_text(cost: Column | str) -> Column:
    """Money as printed: two decimals from the exact binary value, halves to even.

    ``format_number`` rounds the double's exact value and keeps the sign of a
    small negative (``-0.00``); only its thousands separators are removed.
    """
    return F.translate(F.format_number(as_double(cost), 2), ",", "")


def delta_text(delta: Column | str) -> Column:
    """Whole percent with a percent sign, or N/A; no plus sign and never -0%."""
    return F.coalesce(F.concat(_col(delta).cast("string"), F.lit("%")), F.lit(NO_DELTA_TEXT))


def date_caption(report_date: Column | str) -> Column:
    """Caption of the summary message."""
    return F.concat(F.lit("*Date:* "), F.date_format(_col(report_date), "yyyy-MM-dd"))


def project_text(project_id: Column | str) -> Column:
    """A project id as printed; the NULL project prints as None."""
    return F.coalesce(_col(project_id), F.lit(NULL_TEXT))


def project_heading(project_id: Column | str) -> Column:
    """Heading of a project's reply."""
    return F.concat(F.lit("Project: "), project_text(project_id))


def fence(text: Column | str) -> Column:
    """Wrap a table in a code fence: three backticks and a newline on each side."""
    return F.concat(F.lit("```\n"), _col(text), F.lit("\n```"))


def null_safe_on(left, right, keys: list[str]) -> Column:
    """Join condition matching NULL keys to NULL keys, for joins after the comparison."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
