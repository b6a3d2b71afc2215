"""Column expressions: days, deltas, labels and printed texts."""

from costlens.functions.columns import (
    as_double,
    baseline_or_zero,
    cost_text,
    date_caption,
    day_start,
    delta_text,
    fence,
    line_delta_pct,
    money,
    null_safe_on,
    project_heading,
    project_text,
    report_dates,
    rollup_delta_pct,
    run_cutoff,
    sku_label,
    usage_date,
    utc_midnight,
)

__all__ = [
    "as_double",
    "baseline_or_zero",
    "cost_text",
    "date_caption",
    "day_start",
    "delta_text",
    "fence",
    "line_delta_pct",
    "money",
    "null_safe_on",
    "project_heading",
    "project_text",
    "report_dates",
    "rollup_delta_pct",
    "run_cutoff",
    "sku_label",
    "usage_date",
    "utc_midnight",
]
