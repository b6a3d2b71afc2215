"""Ready-to-run jobs on spend by month, team, price list, cause of change and dimension, and on the stored export.

Like ``costlens.jobs``, each takes a SparkSession and the folder of tables, and
stands beside a DuckDB statement of the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.jobs import billing, table_path, work_folder
from costlens.operators import repair, spending
from costlens.streaming import day_store

# The raw export with its UTC usage day, project and exact money.
EXPORT_SQL = """WITH export AS (
  SELECT *, project.id AS project_id, coalesce(CAST(cost AS DECIMAL(28,9)), 0) AS money,
         CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date
  FROM billing_export)"""


def month_to_date_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every project's spend so far in the month on each day, beside the same stretch of last month."""
    return spending.month_to_date_spend(billing(spark, tables_dir))


MONTH_TO_DATE_SPEND_SQL = EXPORT_SQL + """, days AS (
  SELECT CAST(unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY)) AS DATE) AS usage_date FROM export),
daily AS (SELECT usage_date, project_id, sum(money) AS cost FROM export GROUP BY ALL),
stretches AS (
  SELECT d.usage_date, p.project_id, date_trunc('month', d.usage_date) AS this_first,
         date_trunc('month', d.usage_date) - INTERVAL 1 MONTH AS last_first,
         least(d.usage_date - INTERVAL 1 MONTH, date_trunc('month', d.usage_date) - INTERVAL 1 DAY) AS last_until
  FROM days d, (SELECT DISTINCT project_id FROM export) p),
sums AS (
  SELECT s.usage_date, s.project_id,
         coalesce(sum(c.cost) FILTER (WHERE c.usage_date BETWEEN s.this_first AND s.usage_date), 0) AS now,
         coalesce(sum(c.cost) FILTER (WHERE c.usage_date BETWEEN s.last_first AND s.last_until), 0) AS before
  FROM stretches s LEFT JOIN daily c ON c.project_id IS NOT DISTINCT FROM s.project_id GROUP BY ALL)
SELECT usage_date, project_id, CAST(now AS DOUBLE) AS month_to_date, CAST(before AS DOUBLE) AS last_month_to_date,
  CASE WHEN before > 0 THEN CAST(round_even((CAST(now AS DOUBLE) - CAST(before AS DOUBLE)) / CAST(before AS DOUBLE) * 100, 0) AS BIGINT) END AS delta_pct
FROM sums"""


def team_chargeback_job(spark: SparkSession, tables_dir: str, label_key: str = "team") -> DataFrame:
    """Each month's whole cost by project and team, unlabelled cost shared out."""
    return spending.team_chargeback(billing(spark, tables_dir), label_key)


TEAM_CHARGEBACK_SQL = EXPORT_SQL + r""", teams AS (
  SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, project_id, sum(money) AS direct,
         nullif(regexp_replace(list_filter(labels, lambda l: l.key = 'team')[1].value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS team
  FROM export GROUP BY month, project_id, team),
projects AS (
  SELECT month, project_id, sum(direct) FILTER (WHERE team IS NULL) AS unlabelled,
         sum(direct) FILTER (WHERE team IS NOT NULL AND direct > 0) AS positive
  FROM teams GROUP BY ALL),
shared AS (
  SELECT t.month, t.project_id, t.team, CAST(t.direct AS DOUBLE) AS direct_cost,
         CASE WHEN t.team IS NOT NULL AND t.direct > 0 THEN coalesce(CAST(p.unlabelled AS DOUBLE), 0) * CAST(t.direct AS DOUBLE) / CAST(p.positive AS DOUBLE)
              ELSE 0.0 END AS shared_cost
  FROM teams t JOIN projects p ON t.month = p.month AND t.project_id IS NOT DISTINCT FROM p.project_id
  WHERE t.team IS NOT NULL OR p.positive IS NULL)
SELECT *, direct_cost + shared_cost AS total_cost FROM shared"""


def report_lag_choice_job(spark: SparkSession, tables_dir: str, longest_lag: int = 14) -> DataFrame:
    """What reports with each lag would have missed of the days' cost."""
    return spending.report_lag_choice(billing(spark, tables_dir), longest_lag)


REPORT_LAG_CHOICE_SQL = EXPORT_SQL + """, counted AS (
  SELECT * FROM export WHERE usage_date + INTERVAL 14 DAY + INTERVAL 9 HOUR <= (SELECT max(timezone('UTC', export_time)) FROM export)),
days AS (
  SELECT lag_days, usage_date, CAST(sum(money) AS DOUBLE) AS full_cost,
         coalesce(CAST(sum(money) FILTER (WHERE late) AS DOUBLE), 0) AS late_cost, count(*) FILTER (WHERE late) AS late_rows
  FROM (SELECT *, timezone('UTC', export_time) >= usage_date + lag_days * INTERVAL 1 DAY + INTERVAL 9 HOUR AS late
        FROM counted, range(1, 15) lags(lag_days)) GROUP BY ALL)
SELECT l.lag_days, count(usage_date) AS days, CAST(coalesce(sum(late_rows), 0) AS BIGINT) AS late_rows, coalesce(sum(late_cost), 0) AS late_cost,
  avg(abs(late_cost) / abs(full_cost)) FILTER (WHERE full_cost <> 0) AS mean_gap,
  max(abs(late_cost) / abs(full_cost)) FILTER (WHERE full_cost <> 0) AS worst_gap
FROM range(1, 15) l(lag_days) LEFT JOIN days d ON d.lag_days = l.lag_days GROUP BY l.lag_days"""


def usage_rerating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered usage priced from the price list, beside its billed cost."""
    return spending.usage_rerating(billing(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "sku_catalog")))


USAGE_RERATING_SQL = EXPORT_SQL + """, priced AS (
  SELECT e.*, e.sku.id AS sku_id, e.usage.amount * c.unit_price AS list_price,
         coalesce(cost_type = 'regular' AND cost IS NOT NULL AND e.usage.amount IS NOT NULL AND e.usage.unit = c.usage_unit, false) AS rated
  FROM export e LEFT JOIN sku_catalog c ON e.sku.id = c.sku_id)
SELECT usage_date, sku_id, count(*) FILTER (WHERE rated) AS rated_rows, count(*) FILTER (WHERE NOT rated) AS unrated_rows,
  coalesce(CAST(sum(money) FILTER (WHERE rated) AS DOUBLE), 0) AS billed_cost, coalesce(sum(list_price) FILTER (WHERE rated), 0) AS list_cost,
  billed_cost - list_cost AS over_list, coalesce(CAST(sum(money) FILTER (WHERE NOT rated) AS DOUBLE), 0) AS unrated_cost
FROM priced GROUP BY usage_date, sku_id"""


def spend_change_bridge_job(
    spark: SparkSession, tables_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """The steps from each project's baseline spend to its spend on every report day."""
    return spending.spend_change_bridge(billing(spark, tables_dir), first_day, last_day)


SPEND_CHANGE_BRIDGE_SQL = EXPORT_SQL + """, items AS (
  SELECT usage_date, project_id, sku.description AS text, usage.unit AS unit, CAST(sum(money) AS DOUBLE) AS c, coalesce(sum(usage.amount), 0) AS q
  FROM export GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.usage_date, b.usage_date + 1) AS report_date, CASE WHEN a.usage_date IS NULL THEN b.project_id ELSE a.project_id END AS project_id,
         a.usage_date IS NOT NULL AS ran, b.usage_date IS NOT NULL AS ran_before, a.c AS c1, a.q AS q1, b.c AS c0, b.q AS q0
  FROM items a FULL JOIN items b ON b.usage_date + 1 = a.usage_date AND a.project_id IS NOT DISTINCT FROM b.project_id
    AND a.text IS NOT DISTINCT FROM b.text AND a.unit IS NOT DISTINCT FROM b.unit),
steps AS (SELECT *, ran AND ran_before AND q0 > 0 AND q1 > 0 AS split FROM pairs WHERE report_date <= (SELECT max(usage_date) FROM export))
SELECT report_date, project_id, coalesce(sum(c0), 0) AS baseline_spend, coalesce(sum(c1) FILTER (WHERE NOT ran_before), 0) AS started,
  coalesce(sum(-c0) FILTER (WHERE NOT ran), 0) AS stopped, coalesce(sum(c0 * q1 / q0 - c0) FILTER (WHERE split), 0) AS usage_effect,
  coalesce(sum(c1 - c0 * q1 / q0) FILTER (WHERE split), 0) AS rate_effect,
  coalesce(sum(c1 - c0) FILTER (WHERE ran AND ran_before AND NOT split), 0) AS other_change, coalesce(sum(c1), 0) AS spend
FROM steps GROUP BY report_date, project_id"""


def daily_spend_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows and cost by project, service and region, with all subtotals."""
    return spending.daily_spend_cube(billing(spark, tables_dir))


DAILY_SPEND_CUBE_SQL = EXPORT_SQL + """, named AS (SELECT *, service.description AS service_name, location.region AS region FROM export)
SELECT usage_date, grouping(project_id) = 1 AS all_projects, project_id, grouping(service_name) = 1 AS all_services, service_name AS service,
  grouping(region) = 1 AS all_regions, region, count(*) AS rows, CAST(sum(CAST(cost AS DECIMAL(28,9))) AS DOUBLE) AS cost
FROM named GROUP BY usage_date, CUBE (project_id, service_name, region)"""


def billing_day_store_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """What the stored export holds for each usage day, after taking in all that has landed."""
    root = work_folder(spark, "billing-days", work_dir)
    stored = day_store.store_billing_days(spark, table_path(tables_dir, "billing_export"), f"{root}/days", f"{root}/checkpoint")
    return day_store.stored_day_summary(stored)


BILLING_DAY_STORE_SQL = EXPORT_SQL + """
SELECT usage_date, count(*) AS rows, CAST(sum(CAST(cost AS DECIMAL(28,9))) AS DOUBLE) AS cost, min(export_time) AS first_export, max(export_time) AS last_export
FROM export GROUP BY usage_date"""


def spend_limit_alerts_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None, limit: float = 100.0) -> DataFrame:
    """When each project's cost of a usage day passed the limit, over the streamed export."""
    root = work_folder(spark, "spend-alerts", work_dir)
    return day_store.spend_limit_alerts(spark, table_path(tables_dir, "billing_export"), f"{root}/state", f"{root}/checkpoint", limit)


SPEND_LIMIT_ALERTS_SQL = EXPORT_SQL + """, totals AS (
  SELECT usage_date, project_id, export_time, sum(sum(money)) OVER (PARTITION BY usage_date, project_id ORDER BY export_time) AS total,
         sum(sum(money)) OVER (PARTITION BY usage_date, project_id) AS final
  FROM export GROUP BY usage_date, project_id, export_time),
alerts AS (
  SELECT usage_date, project_id, min(export_time) AS alert_time, arg_min(total, export_time) AS at_alert, any_value(final) AS final
  FROM totals WHERE total > 100 GROUP BY usage_date, project_id)
SELECT usage_date, project_id, alert_time, CAST(at_alert AS DOUBLE) AS cost_at_alert, CAST(final AS DOUBLE) AS final_cost,
  CAST(floor(epoch_us(usage_date + INTERVAL 57 HOUR - timezone('UTC', alert_time)) / 3600000000) AS BIGINT) AS lead_hours
FROM alerts"""


def running_services_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken stretches of days on which each project paid for a SKU, and whether they still go on."""
    return spending.running_services(billing(spark, tables_dir))


RUNNING_SERVICES_SQL = EXPORT_SQL + """, days AS (
  SELECT project_id, sku.description AS sku, usage_date, sum(money) AS cost FROM export GROUP BY ALL HAVING sum(money) <> 0),
marked AS (
  SELECT *, lag(usage_date) OVER pair IS DISTINCT FROM usage_date - 1 AS starts FROM days WINDOW pair AS (PARTITION BY project_id, sku ORDER BY usage_date)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY project_id, sku ORDER BY usage_date) AS stretch FROM marked),
stretches AS (
  SELECT project_id, sku, stretch, min(usage_date) AS first_day, max(usage_date) AS last_day, count(*) AS days, CAST(sum(cost) AS DOUBLE) AS cost
  FROM numbered GROUP BY ALL)
SELECT project_id, sku, first_day, last_day, days, cost,
  first_day - lag(last_day) OVER (PARTITION BY project_id, sku ORDER BY first_day) - 1 AS gap_days,
  last_day = (SELECT max(usage_date) FROM export) AS running
FROM stretches"""


def spread_daily_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's cost by project as reported, and spread over the time that usage took."""
    return spending.spread_daily_cost(billing(spark, tables_dir))


SPREAD_DAILY_COST_SQL = EXPORT_SQL + """, timed AS (
  SELECT project_id, usage_date AS first_day, money, epoch_us(usage_start_time) AS t0, epoch_us(usage_end_time) AS t1 FROM export),
cut AS (
  SELECT *, CAST(unnest(generate_series(first_day, CASE WHEN t1 > t0 THEN CAST(make_timestamp(t1 - 1) AS DATE) ELSE first_day END, INTERVAL 1 DAY)) AS DATE) AS usage_date
  FROM timed)
SELECT usage_date, project_id, CAST(coalesce(sum(money) FILTER (WHERE usage_date = first_day), 0) AS DOUBLE) AS reported_cost,
  sum(CAST(money AS DOUBLE) * CASE WHEN t1 > t0 THEN (least(t1, epoch_us(usage_date + INTERVAL 1 DAY)) - greatest(t0, epoch_us(CAST(usage_date AS TIMESTAMP)))) / (t1 - t0)
      ELSE 1 END) AS spread_cost
FROM cut GROUP BY usage_date, project_id"""


def next_morning_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's cost as it could be estimated the next morning, a day before the report, beside the final cost."""
    return spending.next_morning_estimate(billing(spark, tables_dir))


NEXT_MORNING_ESTIMATE_SQL = EXPORT_SQL + """, timed AS (
  SELECT usage_date, money, timezone('UTC', export_time) AS exported, usage_date + INTERVAL 33 HOUR AS morning FROM export),
days AS (
  SELECT usage_date, any_value(morning) AS morning, coalesce(sum(money) FILTER (WHERE exported < morning), 0) AS seen, sum(money) AS final
  FROM timed WHERE usage_date IS NOT NULL GROUP BY usage_date),
shares AS (
  SELECT d.usage_date, sum(t.money) FILTER (WHERE t.exported < t.morning) AS prompt, sum(t.money) AS known
  FROM days d JOIN timed t ON t.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1 AND t.exported < d.morning GROUP BY d.usage_date),
rated AS (SELECT usage_date, CASE WHEN prompt > 0 AND known > 0 THEN CAST(prompt AS DOUBLE) / CAST(known AS DOUBLE) END AS usual_share FROM shares)
SELECT usage_date, CAST(seen AS DOUBLE) AS seen_cost, usual_share, CAST(seen AS DOUBLE) / usual_share AS estimate, CAST(final AS DOUBLE) AS final_cost
FROM days LEFT JOIN rated USING (usage_date)"""


def cost_level_shifts_job(
    spark: SparkSession, tables_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None, shortest: int = 7
) -> DataFrame:
    """The day each project's daily cost moved lastingly to another level, which a day-over-day report shows only once."""
    return spending.cost_level_shifts(billing(spark, tables_dir), first_day, last_day, shortest)


COST_LEVEL_SHIFTS_SQL = EXPORT_SQL + """, days AS (
  SELECT CAST(unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY)) AS DATE) AS usage_date FROM export),
daily AS (SELECT project_id, usage_date, sum(money) AS cost FROM export GROUP BY ALL),
series AS (
  SELECT p.project_id, d.usage_date, CAST(coalesce(c.cost, 0) AS DOUBLE) AS cost
  FROM (SELECT DISTINCT project_id FROM export) p CROSS JOIN days d
  LEFT JOIN daily c ON c.project_id IS NOT DISTINCT FROM p.project_id AND c.usage_date = d.usage_date),
cuts AS (
  SELECT a.project_id, a.usage_date AS shift_date, avg(b.cost) FILTER (WHERE b.usage_date < a.usage_date) AS mean_before,
         avg(b.cost) FILTER (WHERE b.usage_date >= a.usage_date) AS mean_after,
         1 - (var_pop(b.cost) FILTER (WHERE b.usage_date < a.usage_date) * count(*) FILTER (WHERE b.usage_date < a.usage_date)
              + var_pop(b.cost) FILTER (WHERE b.usage_date >= a.usage_date) * count(*) FILTER (WHERE b.usage_date >= a.usage_date))
             / (var_pop(b.cost) * count(*)) AS explained
  FROM series a JOIN series b ON a.project_id IS NOT DISTINCT FROM b.project_id
  GROUP BY a.project_id, a.usage_date
  HAVING count(*) FILTER (WHERE b.usage_date < a.usage_date) >= 7 AND count(*) FILTER (WHERE b.usage_date >= a.usage_date) >= 7 AND min(b.cost) < max(b.cost))
SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY round(explained, 12) DESC, shift_date) = 1"""


def commitment_plan_job(spark: SparkSession, tables_dir: str, discount: float = 0.3) -> DataFrame:
    """The steady hourly usage of each SKU worth committing to at a discount, and what it would have cost."""
    return spending.commitment_plan(billing(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "sku_catalog")), discount)


# Tries every hour's usage as the commitment, at 30 % discount.
COMMITMENT_PLAN_SQL = """WITH span AS (
  SELECT date_diff('hour', date_trunc('hour', min(usage_start_time)), date_trunc('hour', max(usage_start_time))) + 1 AS hours FROM billing_export),
hourly AS (
  SELECT e.sku.id AS sku_id, unit_price, date_trunc('hour', usage_start_time) AS hour, greatest(sum(coalesce(e.usage.amount, 0)), 0) AS used
  FROM billing_export e JOIN sku_catalog c ON e.sku.id = c.sku_id AND e.usage.unit = c.usage_unit AND NOT c.retired GROUP BY ALL),
levels AS (SELECT DISTINCT sku_id, used AS level FROM hourly UNION SELECT sku_id, 0 FROM hourly),
costs AS (
  SELECT sku_id, level, any_value(unit_price) * (0.7 * level * any_value(hours) + sum(greatest(used - level, 0))) AS cost,
         any_value(unit_price) * sum(used) AS list_cost
  FROM levels JOIN hourly USING (sku_id) CROSS JOIN span GROUP BY sku_id, level),
tried AS (SELECT sku_id, level, list_cost, CASE WHEN level = 0 THEN list_cost ELSE cost END AS cost FROM costs)
SELECT sku_id, level AS committed, list_cost, cost AS plan_cost
FROM tried QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY round(cost, 9), level) = 1"""


def billing_export_repair_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The mended export, usable rows and others, after writing both as tables to a new folder."""
    raw = spark.read.parquet(table_path(tables_dir, "billing_export"))
    catalog = spark.read.parquet(table_path(tables_dir, "sku_catalog"))
    rows = repair.repair_export(raw, catalog, folder or work_folder(spark, "repaired-export"))
    return rows.select(
        F.col("project.id").alias("project_id"), F.col("sku.description").alias("sku"), "usage_start_time", "cost", (F.col("reason") == repair.USABLE).alias("usable")
    )


BILLING_EXPORT_REPAIR_SQL = """WITH rows AS (SELECT DISTINCT * FROM billing_export),
known AS (SELECT project.number AS number, min(project.id) AS id FROM billing_export WHERE project.number IS NOT NULL GROUP BY ALL HAVING count(DISTINCT project.id) = 1),
mended AS (
  SELECT coalesce(r.project.id, k.id) AS project_id, CASE WHEN c.sku_id IS NULL THEN r.sku.description ELSE c.sku_description END AS sku, usage_start_time, cost
  FROM rows r LEFT JOIN known k ON r.project.number = k.number LEFT JOIN sku_catalog c ON r.sku.id = c.sku_id)
SELECT *, sku IS NOT NULL AND cost IS NOT NULL AS usable FROM mended"""
