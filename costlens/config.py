"""Constants that fix what the report prints and which days it compares."""

# The report for run date D covers usage day D-2 against baseline day D-3.
DEFAULT_LAG_DAYS = 2

# SKU descriptions are cut to this many code points before printing and before
# the SKU rollup, so descriptions sharing a prefix merge in the SKU table.
LABEL_WIDTH = 45

# A text table shows at most this many data rows (34 lines with header, rules
# and footer); totals and column widths still cover every row.
MAX_TABLE_ROWS = 30

# The scheduled run fires at this hour (UTC) on the run date; rows exported
# later are late for that run.
RUN_HOUR_UTC = 9

# Money is summed as an exact decimal so that sums do not depend on row order
# or partitioning, and a pair that nets to zero is exactly zero.
# Fifteen decimals keep per-request prices far below a cent.
MONEY_TYPE = "decimal(28,15)"
MONEY_SUM_TYPE = "decimal(38,15)"

# Header texts and footer labels of the three kinds of table.
SKU_HEADERS = ("SKU", "Cost", "Delta")
PROJECT_HEADERS = ("Project", "Cost", "Delta")
OVERALL_LABEL = "OVERALL"
TOTAL_LABEL = "TOTAL"
NULL_TEXT = "None"
NO_DELTA_TEXT = "N/A"
DEFAULT_FALLBACK_TEXT = "GCP Cost Report"
