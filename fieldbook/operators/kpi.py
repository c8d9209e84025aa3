"""KPI report rows: cleaning, section breaks, cell styles and text, alerts and HTML tables.

A report is the rows of one ``report_id`` in ``row_order``; each row holds a section, a
metric and four period values (Day, WTD, MTD, YTD). Work is per report or per cell, so it
partitions by ``report_id``; a report holds a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.text import is_blank
from fieldbook.operators.intake import period_starts

PERIODS = ("Day", "WTD", "MTD", "YTD")

# Cell style by the first keyword found in the lower-cased metric name.
STYLE_RULES = (
    (("brix", "% good", "ratio", "productivity"), "decimal_2"),
    (("value",), "currency_0"),
    (("weight", "losses", "processed", "produced", "drums", "bins", "downtime"), "number_2"),
    (("efficiency",), "decimal_2"),
)
DEFAULT_STYLE = "number_2"

# Alert thresholds: (exact lower-cased metric, comparison, bound, class). Bounds are strict.
ALERT_RULES = (
    ("% good", "<", 90.0, "alert-red"),
    ("total losses", ">", 5000.0, "alert-red"),
    ("conversion ratio", "<", 0.20, "alert-amber"),
    ("broken bins", ">", 3.0, "alert-amber"),
)


def clean_report_rows(rows: DataFrame) -> DataFrame:
    """Null section and metric become empty text; rows with both blank are dropped."""
    section = F.coalesce(F.col("section"), F.lit(""))
    metric = F.coalesce(F.col("metric"), F.lit(""))
    return (rows.withColumn("section", section).withColumn("metric", metric)
            .where(~(is_blank("section") & is_blank("metric"))))


def report_section_breaks(clean: DataFrame) -> DataFrame:
    """Whether each row starts a new section: a non-empty section that differs from the last
    non-empty section of an earlier row of the same report."""
    rows = clean.select("report_id", "row_order", "section").dropDuplicates(["report_id", "row_order"])
    w = Window.partitionBy("report_id").orderBy("row_order").rowsBetween(Window.unboundedPreceding, -1)
    sec = F.when(F.col("section") != "", F.col("section"))
    prev = F.last(sec, ignorenulls=True).over(w)
    starts = sec.isNotNull() & (prev.isNull() | (prev != sec))
    return rows.select("report_id", "row_order", F.coalesce(starts, F.lit(False)).alias("starts_section"),
                       F.when(starts, F.col("section")).alias("heading"))


def metric_style(metric) -> Column:
    m = F.lower(F.coalesce(F.col(metric) if isinstance(metric, str) else metric, F.lit("")))
    out = None
    for words, style in STYLE_RULES:
        cond = None
        for w in words:
            c = m.contains(w)
            cond = c if cond is None else cond | c
        out = F.when(cond, style) if out is None else out.when(cond, style)
    return out.otherwise(DEFAULT_STYLE)


def cell_text(value: Column, style: Column) -> Column:
    """Display text: ``$1,234`` for currency, ``1,234.50`` otherwise; empty for null/NaN."""
    missing = value.isNull() | F.isnan(value)
    return (F.when(missing, "")
            .when(style == "currency_0", F.concat(F.lit("$"), F.format_number(value, 0)))
            .otherwise(F.format_number(value, 2)))


def cells(rows: DataFrame) -> DataFrame:
    """One row per (report_id, row_order, period) with the metric and the value."""
    distinct = rows.dropDuplicates(["report_id", "row_order"])
    return distinct.unpivot(["report_id", "report_date", "row_order", "section", "metric"], list(PERIODS),
                            "period", "value")


def format_kpi_cells(rows: DataFrame) -> DataFrame:
    c = cells(rows)
    style = metric_style("metric")
    return c.select("report_id", "row_order", "period", style.alias("style"),
                    cell_text(F.col("value"), style).alias("cell_text"))


def alert_class(metric, value: Column) -> Column:
    m = F.lower(F.col(metric) if isinstance(metric, str) else metric)
    out = None
    for name, op, bound, cls in ALERT_RULES:
        cond = (m == name) & ((value < bound) if op == "<" else (value > bound))
        out = F.when(cond, cls) if out is None else out.when(cond, cls)
    return F.when(value.isNotNull() & ~F.isnan(value), out)


def kpi_alerts(rows: DataFrame) -> DataFrame:
    c = cells(rows).withColumn("alert_class", alert_class("metric", F.col("value")))
    return (c.where(F.col("alert_class").isNotNull())
            .select("report_id", "row_order", "metric", "period", "value", "alert_class"))


def report_periods(rows: DataFrame) -> DataFrame:
    d = F.col("report_date")
    return rows.select("report_date").distinct().select(
        "report_date", *[c.alias(n) for n, c in period_starts(d).items()])


def html_escape(c: Column) -> Column:
    """Escape ``& < > " '`` for HTML text and attributes."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def render_report_tables(rows: DataFrame) -> DataFrame:
    """One HTML table per report: a header, a section row where a section starts, and one
    row per metric with formatted cells and alert classes. An empty report gives a no-data
    message. Columns: report_id, report_date, html."""
    clean = clean_report_rows(rows)
    breaks = report_section_breaks(clean)
    body = clean.dropDuplicates(["report_id", "row_order"]).join(breaks, ["report_id", "row_order"])
    style = metric_style("metric")
    tds = []
    for p in PERIODS:
        v = F.col(p)
        cls = alert_class("metric", v)
        tds.append(F.concat(F.lit("<td"), F.coalesce(F.concat(F.lit(' class="'), cls, F.lit('"')), F.lit("")),
                            F.lit(">"), html_escape(cell_text(v, style)), F.lit("</td>")))
    section_row = F.when(F.col("starts_section"), F.concat(
        F.lit('<tr class="section"><td colspan="5">'), html_escape(F.col("heading")), F.lit("</td></tr>")))
    row_html = F.concat(F.coalesce(section_row, F.lit("")), F.lit("<tr><td>"), html_escape(F.col("metric")),
                        F.lit("</td>"), *tds, F.lit("</tr>"))
    per_report = (body.groupBy("report_id")
                  .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_order", row_html.alias("h")))),
                                                lambda s: s["h"]), "").alias("rows_html")))
    head = "<tr><th>Metric</th>" + "".join(f"<th>{p}</th>" for p in PERIODS) + "</tr>"
    reports = rows.select("report_id", "report_date").distinct()
    return (reports.join(per_report, "report_id", "left")
            .select("report_id", "report_date", F.when(
                F.coalesce(F.col("rows_html"), F.lit("")) == "",
                F.lit("<p>No report data available.</p>"))
                .otherwise(F.concat(F.lit('<table class="kpi">' + head), F.col("rows_html"), F.lit("</table>")))
                .alias("html")))
