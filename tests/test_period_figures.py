"""Key figures to date against a plain reading over all rows of each period."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fieldbook.operators.periods import FACTORY_METRICS, Metric, period_kpi_matrix

DELIVERY = ("weighbridge_net_weight_kg", "usd_total_value", "good_quality_brix", "rotten_damaged_weight_kg")
SHIFT = ("bins_tipped", "broken_bins", "paste_produced_kg", "drums_produced", "downtime_min")


def table(spark, seed, date, measures):
    rng = random.Random(seed)
    days = [None, *(dt.date(2025, 12, 20) + dt.timedelta(days=rng.randrange(60)) for _ in range(25))]
    rows = [(i, rng.choice(days), *(rng.choice([None, 0, rng.randrange(1, 900)]) for _ in measures)) for i in range(80)]
    ints = spark.createDataFrame(rows, f"submission_id long, {date} date, " + ", ".join(f"{m} int" for m in measures))
    typed = ints.selectExpr("submission_id", date, *(f"cast({m} as decimal(18,6)) {m}" for m in measures))
    return typed, [dict(zip(("id", "day", *measures), r)) for r in rows if r[1]]


def test_factory_figures(spark):
    deliveries, received = table(spark, 1, "intake_date", DELIVERY)
    shifts, worked = table(spark, 2, "shift_date", SHIFT)
    found = {(r.report_date, r.metric): (r.Day, r.WTD, r.MTD, r.YTD) for r in period_kpi_matrix(deliveries, shifts).collect()}
    days = {r["day"] for r in received + worked}
    assert found.keys() == {(d, m.name) for d in days for m in FACTORY_METRICS}
    for d in days:
        for i, start in enumerate((d, d - dt.timedelta(days=d.weekday()), d.replace(day=1), d.replace(month=1, day=1))):
            inside = [r for r in received + worked if start <= r["day"] <= d]

            def total(column):
                return sum(r.get(column) or 0 for r in inside)

            net, brix = total(DELIVERY[0]), [r[DELIVERY[2]] for r in inside if r.get(DELIVERY[2]) is not None]
            expected = (
                sum(DELIVERY[0] in r for r in inside), net, total(DELIVERY[1]), sum(brix) / len(brix) if brix else None,
                (net - total(DELIVERY[3])) * 100 / net if net else None, *map(total, SHIFT), total(SHIFT[2]) / net if net else None)
            for metric, value in zip(FACTORY_METRICS, expected):
                assert found[d, metric.name][i] == (None if value is None else pytest.approx(value, rel=1e-12)), metric


def test_own_metrics_and_no_rows(spark):
    deliveries, received = table(spark, 3, "intake_date", DELIVERY)
    shifts, _ = table(spark, 4, "shift_date", SHIFT)
    heavy = Metric("Own", "Heavy loads", "count", "case when weighbridge_net_weight_kg > 500 then 1 end")
    rows = period_kpi_matrix(deliveries, shifts.limit(0), [heavy]).collect()
    assert sum(r.Day for r in rows) == sum((r[DELIVERY[0]] or 0) > 500 for r in received) > 0
    assert period_kpi_matrix(deliveries.limit(0), shifts.limit(0)).count() == 0
    with pytest.raises(ValueError, match="median"):
        Metric("Own", "Typical load", "median", "weighbridge_net_weight_kg")
