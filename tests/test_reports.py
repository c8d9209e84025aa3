"""Intake and KPI reports on edge rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fieldbook.operators import intake as I
from fieldbook.operators import kpi as K

FACT = ("submission_id long, intake_date date, weighbridge_net_weight_kg decimal(18,6), "
        "rotten_damaged_weight_kg decimal(18,6), rotten_damaged_pct decimal(18,6), good_quality_brix decimal(18,6), "
        "good_quality_ph decimal(18,6), usd_total_value decimal(18,6), price_per_kg decimal(18,6), "
        "submission_number string, submission_name string, load_number string, grower_name string, "
        "farm_name string")


def _fact(spark, rows):
    full = [r + (None,) * (14 - len(r)) for r in rows]
    return spark.createDataFrame(full, FACT)


def test_edges(spark):
    d = dt.date(2026, 3, 1)
    fact = _fact(spark, [
        (1, d, None, Decimal(5)),                                    # net null, rotten 5
        (2, d, Decimal(100), Decimal(10), Decimal(10), Decimal(11)),  # rotten 10 %, brix 11
    ])
    acc = {r.submission_id: (r.acceptable_weight_kg, r.acceptable_pct)
           for r in I.intake_acceptable_weight(fact).collect()}
    assert acc[1] == (Decimal(-5), None)
    assert acc[2][0] == Decimal(90)
    reasons = {r.submission_id: r.exception_reason for r in I.intake_exception_detail(fact).collect()}
    assert reasons[2] == "High rotten %" and reasons[1] == "Missing net weight"
    counts = I.intake_exception_counts(spark, fact, d, d + dt.timedelta(days=1)).orderBy("report_date").collect()
    assert (counts[0].high_rotten_loads, counts[0].low_brix_loads) == (1, 1)
    assert counts[1].high_rotten_loads is None
    summary = I.intake_daily_summary(spark, fact, d, d + dt.timedelta(days=1)).orderBy("report_date").collect()
    assert summary[1].total_loads_received == 0 and summary[1].total_net_weight_kg is None


def test_kpi_cells(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2026, 2, 18), 1, "Intake", "Total Value", -1234.5, 2.5, float("nan"), None),
         (1, dt.date(2026, 2, 18), 2, None, "% Good", 90.0, 89.99, 1234.5, 0.125),
         (1, dt.date(2026, 2, 18), 3, "  ", None, 1.0, 1.0, 1.0, 1.0)],
        "report_id long, report_date date, row_order int, section string, metric string, "
        "Day double, WTD double, MTD double, YTD double")
    cells = {(r.row_order, r.period): (r.style, r.cell_text) for r in K.format_kpi_cells(rows).collect()}
    assert cells[(1, "Day")] == ("currency_0", "$-1,234")
    assert cells[(1, "WTD")] == ("currency_0", "$2")
    assert cells[(1, "MTD")] == ("currency_0", "")
    assert cells[(2, "MTD")] == ("decimal_2", "1,234.50")
    assert cells[(2, "YTD")] == ("decimal_2", "0.12")
    alerts = {(r.row_order, r.period): r.alert_class for r in K.kpi_alerts(rows).collect()}
    assert alerts == {(2, "WTD"): "alert-red", (2, "YTD"): "alert-red"}
    clean = K.clean_report_rows(rows).collect()
    assert [r.row_order for r in clean] == [1, 2] and clean[1].section == ""
    breaks = {r.row_order: r.starts_section for r in K.report_section_breaks(K.clean_report_rows(rows)).collect()}
    assert breaks == {1: True, 2: False}
    html = K.render_report_tables(rows).first().html
    assert html.startswith('<table class="kpi">') and "alert-red" in html and "$-1,234" in html
