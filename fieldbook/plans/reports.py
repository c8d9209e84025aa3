"""Report jobs: the daily intake report family and the daily KPI e-mail family.

Each job is a function of ``(spark, folder)`` that reads the tables it needs from ``folder``
and returns the result as a DataFrame. Parameters default to the plant's settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import intake as I
from fieldbook.operators import kpi as K
from fieldbook.sources.tables import read_table

SEASON_FIRST = dt.date(2026, 1, 1)
SEASON_LAST = dt.date(2026, 4, 10)
KPI_REPORT_DATE = dt.date(2026, 2, 18)


def _fact(spark, folder):
    return read_table(spark, folder, "intake_fact")


def _rows(spark, folder):
    return read_table(spark, folder, "report_rows")


def daily_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every intake date: daily summary, quality breakdown and exception counts."""
    return I.daily_intake_report(_fact(spark, folder))


def intake_acceptable_weight(spark: SparkSession, folder: str) -> DataFrame:
    return I.intake_acceptable_weight(_fact(spark, folder))


def intake_exception_detail(spark: SparkSession, folder: str) -> DataFrame:
    return I.intake_exception_detail(_fact(spark, folder))


def intake_daily_summary(spark: SparkSession, folder: str, first: dt.date = SEASON_FIRST,
                         last: dt.date = SEASON_LAST) -> DataFrame:
    return I.intake_daily_summary(spark, _fact(spark, folder), first, last)


def intake_quality_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return I.intake_quality_breakdown(_fact(spark, folder))


def intake_exception_counts(spark: SparkSession, folder: str, first: dt.date = SEASON_FIRST,
                            last: dt.date = SEASON_LAST) -> DataFrame:
    return I.intake_exception_counts(spark, _fact(spark, folder), first, last)


def period_intake_kpis(spark: SparkSession, folder: str, report_date: dt.date = KPI_REPORT_DATE) -> DataFrame:
    return I.period_intake_kpis(_fact(spark, folder), report_date)


def clean_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return K.clean_report_rows(_rows(spark, folder)).select(
        "report_id", "report_date", "row_order", "section", "metric", *K.PERIODS)


def report_section_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return K.report_section_breaks(K.clean_report_rows(_rows(spark, folder)))


def format_kpi_cells(spark: SparkSession, folder: str) -> DataFrame:
    return K.format_kpi_cells(_rows(spark, folder))


def kpi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return K.kpi_alerts(_rows(spark, folder))


def report_periods(spark: SparkSession, folder: str) -> DataFrame:
    return K.report_periods(_rows(spark, folder))


def render_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    return K.render_report_tables(_rows(spark, folder))


def daily_kpi_email_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per report: the report date and its period starts, and the e-mail body holding the
    rendered KPI table (cleaned rows, formatted cells, alert classes)."""
    rows = _rows(spark, folder)
    periods = K.report_periods(rows)
    tables = K.render_report_tables(rows)
    header = F.concat(
        F.lit("<h2>Daily Factory Report - "), F.date_format("report_date", "yyyy-MM-dd"), F.lit("</h2>"),
        F.lit("<p>Week from "), F.date_format("week_start_date", "yyyy-MM-dd"),
        F.lit(", month from "), F.date_format("month_start_date", "yyyy-MM-dd"),
        F.lit(", production year from "), F.date_format("production_year_start_date", "yyyy-MM-dd"), F.lit("</p>"))
    return (tables.join(periods, "report_date", "left")
            .select("report_id", "report_date", "week_start_date", "month_start_date",
                    "production_year_start_date", F.concat(header, F.col("html")).alias("html")))


# Expected-result SQL (DuckDB) for the daily intake report, over a view named intake_fact.
DAILY_INTAKE_REPORT_SQL = """
SELECT intake_date AS report_date,
       count(*) AS total_loads_received,
       CAST(sum(coalesce(weighbridge_net_weight_kg, 0)) AS DECIMAL(38,6)) AS total_net_weight_kg,
       CAST(sum(coalesce(usd_total_value, 0)) AS DECIMAL(38,6)) AS total_value_usd,
       avg(CAST(price_per_kg AS DOUBLE)) AS avg_price_per_kg,
       avg(CAST(good_quality_brix AS DOUBLE)) AS avg_brix,
       avg(CAST(good_quality_ph AS DOUBLE)) AS avg_ph,
       CAST(sum(coalesce(weighbridge_net_weight_kg, 0) - coalesce(rotten_damaged_weight_kg, 0)) AS DECIMAL(38,6))
           AS acceptable_weight_kg,
       CAST(sum(coalesce(rotten_damaged_weight_kg, 0)) AS DECIMAL(38,6)) AS rotten_damaged_weight_kg,
       CAST(sum(coalesce(weighbridge_net_weight_kg, 0)) AS DECIMAL(38,6)) AS total_weight_kg,
       CASE WHEN sum(coalesce(weighbridge_net_weight_kg, 0)) > 0 THEN
           CAST(sum(coalesce(weighbridge_net_weight_kg, 0) - coalesce(rotten_damaged_weight_kg, 0)) AS DOUBLE) * 100
           / CAST(sum(coalesce(weighbridge_net_weight_kg, 0)) AS DOUBLE) END AS acceptable_pct,
       CASE WHEN sum(coalesce(weighbridge_net_weight_kg, 0)) > 0 THEN
           CAST(sum(coalesce(rotten_damaged_weight_kg, 0)) AS DOUBLE) * 100
           / CAST(sum(coalesce(weighbridge_net_weight_kg, 0)) AS DOUBLE) END AS rotten_damaged_pct,
       sum(CASE WHEN rotten_damaged_pct >= 10 THEN 1 ELSE 0 END) AS high_rotten_loads,
       sum(CASE WHEN good_quality_brix < 12 THEN 1 ELSE 0 END) AS low_brix_loads,
       sum(CASE WHEN weighbridge_net_weight_kg IS NULL THEN 1 ELSE 0 END) AS missing_net_weight,
       sum(CASE WHEN usd_total_value IS NULL THEN 1 ELSE 0 END) AS missing_total_value
FROM intake_fact
WHERE intake_date IS NOT NULL
GROUP BY intake_date
"""

INTAKE_EXCEPTION_DETAIL_SQL = """
SELECT intake_date AS report_date, submission_id, submission_number, submission_name, load_number,
       grower_name, farm_name, weighbridge_net_weight_kg, rotten_damaged_weight_kg, rotten_damaged_pct,
       good_quality_brix, good_quality_ph, usd_total_value,
       CASE WHEN rotten_damaged_pct >= 10 THEN 'High rotten %'
            WHEN good_quality_brix < 12 THEN 'Low brix'
            WHEN weighbridge_net_weight_kg IS NULL THEN 'Missing net weight'
            WHEN usd_total_value IS NULL THEN 'Missing total value' END AS exception_reason
FROM intake_fact
WHERE intake_date IS NOT NULL
  AND (rotten_damaged_pct >= 10 OR good_quality_brix < 12
       OR weighbridge_net_weight_kg IS NULL OR usd_total_value IS NULL)
"""

INTAKE_DAILY_SUMMARY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(DATE '2026-01-01', DATE '2026-04-10', INTERVAL 1 DAY) t(d)
), m AS (
  SELECT intake_date, count(*) AS n,
         CAST(sum(coalesce(weighbridge_net_weight_kg, 0)) AS DECIMAL(38,6)) AS net,
         CAST(sum(coalesce(usd_total_value, 0)) AS DECIMAL(38,6)) AS val,
         avg(CAST(price_per_kg AS DOUBLE)) AS p, avg(CAST(good_quality_brix AS DOUBLE)) AS b,
         avg(CAST(good_quality_ph AS DOUBLE)) AS ph
  FROM intake_fact GROUP BY intake_date
)
SELECT report_date, coalesce(n, 0) AS total_loads_received, net AS total_net_weight_kg, val AS total_value_usd,
       p AS avg_price_per_kg, b AS avg_brix, ph AS avg_ph
FROM days LEFT JOIN m ON m.intake_date = days.report_date
"""

INTAKE_EXCEPTION_COUNTS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(DATE '2026-01-01', DATE '2026-04-10', INTERVAL 1 DAY) t(d)
), m AS (
  SELECT intake_date,
         sum(CASE WHEN rotten_damaged_pct >= 10 THEN 1 ELSE 0 END) AS high_rotten_loads,
         sum(CASE WHEN good_quality_brix < 12 THEN 1 ELSE 0 END) AS low_brix_loads,
         sum(CASE WHEN weighbridge_net_weight_kg IS NULL THEN 1 ELSE 0 END) AS missing_net_weight,
         sum(CASE WHEN usd_total_value IS NULL THEN 1 ELSE 0 END) AS missing_total_value
  FROM intake_fact GROUP BY intake_date
)
SELECT report_date, high_rotten_loads, low_brix_loads, missing_net_weight, missing_total_value
FROM days LEFT JOIN m ON m.intake_date = days.report_date
"""

INTAKE_ACCEPTABLE_WEIGHT_SQL = """
SELECT submission_id, intake_date, weighbridge_net_weight_kg, rotten_damaged_weight_kg,
       coalesce(weighbridge_net_weight_kg, 0) - coalesce(rotten_damaged_weight_kg, 0) AS acceptable_weight_kg,
       CASE WHEN coalesce(weighbridge_net_weight_kg, 0) > 0 THEN
         CAST(coalesce(weighbridge_net_weight_kg, 0) - coalesce(rotten_damaged_weight_kg, 0) AS DOUBLE) * 100
         / CAST(weighbridge_net_weight_kg AS DOUBLE) END AS acceptable_pct
FROM intake_fact WHERE intake_date IS NOT NULL
"""

PERIOD_INTAKE_KPIS_SQL = """
WITH f AS (SELECT * FROM intake_fact WHERE intake_date IS NOT NULL),
b AS (SELECT DATE '2026-02-18' AS r, DATE '2026-02-16' AS w, DATE '2026-02-01' AS m, DATE '2026-01-01' AS y)
SELECT r AS report_date, 'loads_received' AS metric,
  CAST(count(*) FILTER (WHERE intake_date = r) AS DOUBLE) AS "Day",
  CAST(count(*) FILTER (WHERE intake_date BETWEEN w AND r) AS DOUBLE) AS "WTD",
  CAST(count(*) FILTER (WHERE intake_date BETWEEN m AND r) AS DOUBLE) AS "MTD",
  CAST(count(*) FILTER (WHERE intake_date BETWEEN y AND r) AS DOUBLE) AS "YTD"
FROM f, b GROUP BY r
UNION ALL
SELECT r, 'net_weight_kg',
  coalesce(CAST(sum(weighbridge_net_weight_kg) FILTER (WHERE intake_date = r) AS DOUBLE), 0),
  coalesce(CAST(sum(weighbridge_net_weight_kg) FILTER (WHERE intake_date BETWEEN w AND r) AS DOUBLE), 0),
  coalesce(CAST(sum(weighbridge_net_weight_kg) FILTER (WHERE intake_date BETWEEN m AND r) AS DOUBLE), 0),
  coalesce(CAST(sum(weighbridge_net_weight_kg) FILTER (WHERE intake_date BETWEEN y AND r) AS DOUBLE), 0)
FROM f, b GROUP BY r
UNION ALL
SELECT r, 'total_value_usd',
  coalesce(CAST(sum(usd_total_value) FILTER (WHERE intake_date = r) AS DOUBLE), 0),
  coalesce(CAST(sum(usd_total_value) FILTER (WHERE intake_date BETWEEN w AND r) AS DOUBLE), 0),
  coalesce(CAST(sum(usd_total_value) FILTER (WHERE intake_date BETWEEN m AND r) AS DOUBLE), 0),
  coalesce(CAST(sum(usd_total_value) FILTER (WHERE intake_date BETWEEN y AND r) AS DOUBLE), 0)
FROM f, b GROUP BY r
"""

REPORT_PERIODS_SQL = """
SELECT DISTINCT report_date,
       CAST(report_date - CAST((isodow(report_date) - 1) AS INTEGER) AS DATE) AS week_start_date,
       CAST(date_trunc('month', report_date) AS DATE) AS month_start_date,
       CAST(date_trunc('year', report_date) AS DATE) AS production_year_start_date
FROM report_rows
"""

KPI_ALERTS_SQL = """
WITH c AS (
  SELECT DISTINCT report_id, row_order, metric, period, value FROM (
    SELECT report_id, row_order, metric, 'Day' AS period, "Day" AS value FROM report_rows
    UNION ALL SELECT report_id, row_order, metric, 'WTD', "WTD" FROM report_rows
    UNION ALL SELECT report_id, row_order, metric, 'MTD', "MTD" FROM report_rows
    UNION ALL SELECT report_id, row_order, metric, 'YTD', "YTD" FROM report_rows)
  WHERE value IS NOT NULL AND NOT isnan(value)
), a AS (
  SELECT *, CASE WHEN lower(metric) = '% good' AND value < 90 THEN 'alert-red'
                 WHEN lower(metric) = 'total losses' AND value > 5000 THEN 'alert-red'
                 WHEN lower(metric) = 'conversion ratio' AND value < 0.20 THEN 'alert-amber'
                 WHEN lower(metric) = 'broken bins' AND value > 3 THEN 'alert-amber' END AS alert_class
  FROM c
)
SELECT * FROM a WHERE alert_class IS NOT NULL
"""

INTAKE_QUALITY_BREAKDOWN_SQL = """
SELECT intake_date AS report_date,
       CAST(sum(coalesce(weighbridge_net_weight_kg, 0) - coalesce(rotten_damaged_weight_kg, 0)) AS DECIMAL(38,6))
           AS acceptable_weight_kg,
       CAST(sum(coalesce(rotten_damaged_weight_kg, 0)) AS DECIMAL(38,6)) AS rotten_damaged_weight_kg,
       CAST(sum(coalesce(weighbridge_net_weight_kg, 0)) AS DECIMAL(38,6)) AS total_weight_kg,
       CASE WHEN sum(coalesce(weighbridge_net_weight_kg, 0)) > 0 THEN
           CAST(sum(coalesce(weighbridge_net_weight_kg, 0) - coalesce(rotten_damaged_weight_kg, 0)) AS DOUBLE) * 100
           / CAST(sum(coalesce(weighbridge_net_weight_kg, 0)) AS DOUBLE) END AS acceptable_pct,
       CASE WHEN sum(coalesce(weighbridge_net_weight_kg, 0)) > 0 THEN
           CAST(sum(coalesce(rotten_damaged_weight_kg, 0)) AS DOUBLE) * 100
           / CAST(sum(coalesce(weighbridge_net_weight_kg, 0)) AS DOUBLE) END AS rotten_damaged_pct,
       CAST(sum(coalesce(usd_total_value, 0)) AS DECIMAL(38,6)) AS total_value_usd
FROM intake_fact WHERE intake_date IS NOT NULL GROUP BY intake_date
"""

REPORT_SECTION_BREAKS_SQL = """
WITH c AS (
  SELECT DISTINCT report_id, row_order, coalesce(section, '') AS section, coalesce(metric, '') AS metric
  FROM report_rows
), k AS (
  SELECT * FROM c WHERE NOT (regexp_full_match(section, '\\s*') AND regexp_full_match(metric, '\\s*'))
), p AS (
  SELECT report_id, row_order, section,
         last_value(CASE WHEN section <> '' THEN section END IGNORE NULLS) OVER (
           PARTITION BY report_id ORDER BY row_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM k
)
SELECT report_id, row_order,
       coalesce(section <> '' AND (prev IS NULL OR prev <> section), false) AS starts_section,
       CASE WHEN section <> '' AND (prev IS NULL OR prev <> section) THEN section END AS heading
FROM p
"""


def grower_intake_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What each grower delivered over all intake rows, with or without a date."""
    return I.grower_intake_summary(_fact(spark, folder))


GROWER_INTAKE_SUMMARY_SQL = r"""
WITH named AS (
  SELECT *, lower(nullif(regexp_replace(grower_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS grower
  FROM intake_fact
), totals AS (
  SELECT grower, count(*) AS loads,
         sum(coalesce(weighbridge_net_weight_kg, 0)) AS net_weight_kg,
         sum(coalesce(rotten_damaged_weight_kg, 0)) AS rotten_damaged_weight_kg,
         CAST(sum(good_quality_brix) AS DOUBLE) / nullif(count(good_quality_brix), 0) AS avg_brix,
         sum(coalesce(usd_total_value, 0)) AS total_value_usd,
         count(*) FILTER (WHERE rotten_damaged_pct >= 10 OR good_quality_brix < 12
                          OR weighbridge_net_weight_kg IS NULL OR usd_total_value IS NULL) AS exception_loads
  FROM named GROUP BY grower
)
SELECT grower, loads, net_weight_kg, rotten_damaged_weight_kg,
       CASE WHEN net_weight_kg > 0
            THEN CAST(net_weight_kg - rotten_damaged_weight_kg AS DOUBLE) * 100 / CAST(net_weight_kg AS DOUBLE) END
         AS acceptable_pct,
       avg_brix, total_value_usd, exception_loads
FROM totals
"""
