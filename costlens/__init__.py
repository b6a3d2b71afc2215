"""costlens: daily cloud cost reporting on Spark DataFrames.

From a table or stream of billing line items, costlens computes daily spend by
project and SKU, compares each report day with the day before, rolls the
result up into ranked SKU, project and overall totals, and lays the totals out
as text tables and chat message payloads, for one run date or a whole history.
Every step is a DataFrame-to-DataFrame function built from Spark's built-in
operators, so the work is planned by Catalyst and runs on the executors.
"""

from costlens.config import DEFAULT_LAG_DAYS, LABEL_WIDTH, MAX_TABLE_ROWS

__all__ = ["DEFAULT_LAG_DAYS", "LABEL_WIDTH", "MAX_TABLE_ROWS"]
