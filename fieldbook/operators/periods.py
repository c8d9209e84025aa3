"""Key figures to date: any metric for the day, week, month and year up to every date.

Rows are added up per day first; periods then run over one small row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.intake import PERIODS, period_starts


@dataclass(frozen=True)
class Metric:
    """A figure of a report section, from SQL expressions over the reported rows.

    ``kind`` is ``sum``, ``average`` or ``count`` of the non-null values, or ``ratio``: the sum of the values,
    times ``factor``, by the sum of the divisors.
    """

    section: str
    name: str
    kind: str
    value: str
    divisor: str = "null"
    factor: float = 1

    def __post_init__(self):
        if self.kind not in ("sum", "average", "count", "ratio"):
            raise ValueError(f"{self.name}: no such kind of metric: {self.kind}")

    def daily(self) -> tuple[Column, Column]:
        """What is added up per day: the figure itself, and what it is divided by."""
        value = F.expr(self.value)
        if self.kind == "count":
            return F.count(value), F.lit(None).cast("long")
        return F.sum(value), F.count(value) if self.kind == "average" else F.sum(F.expr(self.divisor).cast("decimal(18,6)"))

    def result(self, total: Column, divisor: Column) -> Column:
        total, divisor = F.coalesce(total.cast("double"), F.lit(0.0)), divisor.cast("double")
        if self.kind in ("sum", "count"):
            return total
        return F.when(divisor > 0, total * self.factor / divisor)


NET = "weighbridge_net_weight_kg"
FACTORY_METRICS = (
    Metric("Intake", "Loads Received", "count", "intake_date"),
    Metric("Intake", "Tomatoes Received (kg)", "sum", NET),
    Metric("Intake", "Total Value (USD)", "sum", "usd_total_value"),
    Metric("Intake", "Avg Brix", "average", "good_quality_brix"),
    Metric("Intake", "% Good", "ratio", f"coalesce({NET}, 0) - coalesce(rotten_damaged_weight_kg, 0)", NET, 100),
    Metric("Production", "Bins Tipped", "sum", "bins_tipped"),
    Metric("Production", "Broken Bins", "sum", "broken_bins"),
    Metric("Production", "Paste Produced (kg)", "sum", "paste_produced_kg"),
    Metric("Production", "Drums Produced", "sum", "drums_produced"),
    Metric("Production", "Downtime (min)", "sum", "downtime_min"),
    Metric("Production", "Conversion Ratio", "ratio", "paste_produced_kg", NET),
)


def period_kpi_matrix(deliveries: DataFrame, shifts: DataFrame, metrics: Sequence[Metric] = FACTORY_METRICS) -> DataFrame:
    """One row per metric and date that has a delivery (``intake_date``) or a shift report (``shift_date``).

    Rows without a date count nowhere. A sum over nothing is 0, a mean is null, and so is a ratio whose divisor
    is not above 0.
    """
    rows = deliveries.unionByName(shifts, allowMissingColumns=True).withColumn("report_date", F.coalesce("intake_date", "shift_date"))
    parts = [part.alias(f"{name}{i}") for i, m in enumerate(metrics) for name, part in zip(("total", "divisor"), m.daily())]
    days = rows.where("report_date is not null").groupBy("report_date").agg(*parts)
    day = F.col("report_date")
    starts = dict(zip(PERIODS, (day, *period_starts(day).values())))
    days = days.select("*", *(start.alias(f"{p}_start") for p, start in starts.items()))

    def figure(i: int, metric: Metric, period: str) -> Column:
        to_date = Window.partitionBy(f"{period}_start").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
        return metric.result(*(F.sum(f"{part}{i}").over(to_date) for part in ("total", "divisor"))).alias(f"{period}{i}")

    figures = days.select("report_date", *(figure(i, m, p) for i, m in enumerate(metrics) for p in PERIODS))
    matrix = F.array(*(F.struct(F.lit(m.section).alias("section"), F.lit(m.name).alias("metric"),
                                *(F.col(f"{p}{i}").alias(p) for p in PERIODS)) for i, m in enumerate(metrics)))
    return figures.select("report_date", F.inline(matrix))
