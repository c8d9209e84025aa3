"""The daily intake management report: acceptable weight, summary, quality breakdown and
quality exceptions, for one day or for every day at once.

Every measure is one aggregate over ``intake_fact`` grouped by ``intake_date``; the four
result sets of the report fold into one pass (one shuffle, partial aggregation map-side).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.text import blank_to_null

NET = "weighbridge_net_weight_kg"
ROTTEN = "rotten_damaged_weight_kg"
ROTTEN_PCT = "rotten_damaged_pct"
BRIX = "good_quality_brix"
PH = "good_quality_ph"
VALUE = "usd_total_value"
PRICE = "price_per_kg"

# Quality and completeness rules, in the order that names a delivery's first reason.
HIGH_ROTTEN_PCT = 10
LOW_BRIX = 12


def exception_rules():
    return (
        ("High rotten %", F.col(ROTTEN_PCT) >= HIGH_ROTTEN_PCT),
        ("Low brix", F.col(BRIX) < LOW_BRIX),
        ("Missing net weight", F.col(NET).isNull()),
        ("Missing total value", F.col(VALUE).isNull()),
    )

SUM_TYPE = "decimal(38,6)"


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(18,6)"))


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part.cast("double") * 100 / whole.cast("double"))


def _mean(c: str) -> Column:
    """The exact sum over the count: the same in whatever order rows arrive, and not cut to a decimal's scale."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def intake_acceptable_weight(fact: DataFrame) -> DataFrame:
    """Per delivery with an intake date: net minus rotten weight (nulls as 0, may be
    negative) and its share of the net weight, null unless the net weight is positive."""
    acc = (_z(NET) - _z(ROTTEN)).cast("decimal(19,6)")
    return (fact.where(F.col("intake_date").isNotNull())
            .select("submission_id", "intake_date", NET, ROTTEN,
                    acc.alias("acceptable_weight_kg"),
                    _pct(acc, _z(NET)).alias("acceptable_pct")))


def intake_exception_detail(fact: DataFrame) -> DataFrame:
    """Deliveries breaking a rule, with the first rule each breaks as the reason."""
    reason = None
    for name, rule in exception_rules():
        reason = F.when(rule, name) if reason is None else reason.when(rule, name)
    hit = None
    for _, rule in exception_rules():
        r = F.coalesce(rule, F.lit(False))
        hit = r if hit is None else hit | r
    return (fact.where(F.col("intake_date").isNotNull() & hit)
            .select(F.col("intake_date").alias("report_date"), "submission_id", "submission_number",
                    "submission_name", "load_number", "grower_name", "farm_name", NET, ROTTEN,
                    ROTTEN_PCT, BRIX, PH, VALUE, reason.alias("exception_reason")))


def _count_rule(rule: Column) -> Column:
    # sum, not count_if: a day without rows gives null, as the report does.
    return F.sum(F.when(rule, 1).otherwise(0)).cast("bigint")


def daily_measures(fact: DataFrame) -> DataFrame:
    """All measures of the daily report per intake date, in one aggregation."""
    acc = _z(NET) - _z(ROTTEN)
    agg = (fact.where(F.col("intake_date").isNotNull())
           .groupBy(F.col("intake_date").alias("report_date"))
           .agg(F.count(F.lit(1)).alias("total_loads_received"),
                F.sum(_z(NET)).cast(SUM_TYPE).alias("total_net_weight_kg"),
                F.sum(_z(VALUE)).cast(SUM_TYPE).alias("total_value_usd"),
                _mean(PRICE).alias("avg_price_per_kg"),
                _mean(BRIX).alias("avg_brix"),
                _mean(PH).alias("avg_ph"),
                F.sum(acc).cast(SUM_TYPE).alias("acceptable_weight_kg"),
                F.sum(_z(ROTTEN)).cast(SUM_TYPE).alias("rotten_damaged_weight_kg"),
                _count_rule(F.col(ROTTEN_PCT) >= HIGH_ROTTEN_PCT).alias("high_rotten_loads"),
                _count_rule(F.col(BRIX) < LOW_BRIX).alias("low_brix_loads"),
                _count_rule(F.col(NET).isNull()).alias("missing_net_weight"),
                _count_rule(F.col(VALUE).isNull()).alias("missing_total_value")))
    total = F.col("total_net_weight_kg")
    return (agg.withColumn("total_weight_kg", total)
            .withColumn("acceptable_pct", _pct(F.col("acceptable_weight_kg"), total))
            .withColumn("rotten_damaged_pct", _pct(F.col("rotten_damaged_weight_kg"), total)))


DAILY_REPORT_COLUMNS = (
    "report_date", "total_loads_received", "total_net_weight_kg", "total_value_usd", "avg_price_per_kg",
    "avg_brix", "avg_ph", "acceptable_weight_kg", "rotten_damaged_weight_kg", "total_weight_kg",
    "acceptable_pct", "rotten_damaged_pct", "high_rotten_loads", "low_brix_loads", "missing_net_weight",
    "missing_total_value")
SUMMARY_COLUMNS = DAILY_REPORT_COLUMNS[:7]
QUALITY_COLUMNS = ("report_date", "acceptable_weight_kg", "rotten_damaged_weight_kg", "total_weight_kg",
                   "acceptable_pct", "rotten_damaged_pct", "total_value_usd")
EXCEPTION_COUNT_COLUMNS = ("report_date", "high_rotten_loads", "low_brix_loads", "missing_net_weight",
                           "missing_total_value")


def daily_intake_report(fact: DataFrame) -> DataFrame:
    """Summary, quality breakdown and exception counts per intake date, one row each."""
    return daily_measures(fact).select(*DAILY_REPORT_COLUMNS)


def calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every day from ``first`` to ``last`` (a small, bounded frame)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("report_date"))


def over_days(spark: SparkSession, fact: DataFrame, first: dt.date, last: dt.date, columns) -> DataFrame:
    """Daily measures for every calendar day of a range; a day without deliveries gets a
    zero count and null measures."""
    measures = daily_measures(fact.where(F.col("intake_date").between(F.lit(first), F.lit(last))))
    # Both sides hold at most one row per day of the range, so the join is small.
    out = calendar(spark, first, last).join(measures, "report_date", "left")
    if "total_loads_received" in columns:
        out = out.withColumn("total_loads_received",
                             F.coalesce(F.col("total_loads_received"), F.lit(0).cast("bigint")))
    return out.select(*columns)


def intake_daily_summary(spark: SparkSession, fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return over_days(spark, fact, first, last, SUMMARY_COLUMNS)


def intake_quality_breakdown(fact: DataFrame) -> DataFrame:
    return daily_measures(fact).select(*QUALITY_COLUMNS)


def intake_exception_counts(spark: SparkSession, fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return over_days(spark, fact, first, last, EXCEPTION_COUNT_COLUMNS)


def period_starts(d: Column) -> dict:
    """Week (Monday), month and production-year (1 January) starts of a date column."""
    return {
        "week_start_date": F.date_sub(d, (F.dayofweek(d) + 5) % 7),
        "month_start_date": F.trunc(d, "month"),
        "production_year_start_date": F.trunc(d, "year"),
    }


PERIODS = ("Day", "WTD", "MTD", "YTD")


def period_intake_kpis(fact: DataFrame, report_date: dt.date) -> DataFrame:
    """Loads, net weight and value for the day, week, month and year to a report date.

    Only rows from the earliest period start up to the date are scanned (pushed to parquet).
    """
    r = F.lit(report_date)
    starts = period_starts(r)
    lower = {"Day": r, "WTD": starts["week_start_date"], "MTD": starts["month_start_date"],
             "YTD": starts["production_year_start_date"]}
    week_start = report_date - dt.timedelta(days=report_date.weekday())
    earliest = min(week_start, report_date.replace(day=1), report_date.replace(month=1, day=1))
    d = F.col("intake_date")
    scoped = fact.where(d.between(F.lit(earliest), r))
    aggs = []
    for p in PERIODS:
        inside = d.between(lower[p], r)
        aggs += [F.sum(F.when(inside, 1).otherwise(0)).cast("double").alias(f"loads_received|{p}"),
                 F.coalesce(F.sum(F.when(inside, F.col(NET))), F.lit(0)).cast("double").alias(f"net_weight_kg|{p}"),
                 F.coalesce(F.sum(F.when(inside, F.col(VALUE))), F.lit(0)).cast("double").alias(f"total_value_usd|{p}")]
    wide = scoped.agg(*aggs)
    metrics = ("loads_received", "net_weight_kg", "total_value_usd")
    rows = [F.struct(F.lit(m).alias("metric"),
                     *[F.coalesce(F.col(f"`{m}|{p}`"), F.lit(0.0)).alias(p) for p in PERIODS]) for m in metrics]
    return (wide.select(F.explode(F.array(*rows)).alias("r"))
            .select(r.alias("report_date"), "r.metric", *[f"r.{p}" for p in PERIODS]))


def grower_intake_summary(fact: DataFrame) -> DataFrame:
    """Per grower (name without case and padding; null for all unnamed): loads, weights, value and exceptions."""
    broken = F.lit(False)
    for _, rule in exception_rules():
        broken = broken | F.coalesce(rule, F.lit(False))
    totals = fact.groupBy(F.lower(blank_to_null("grower_name")).alias("grower")).agg(
        F.count("*").alias("loads"),
        F.sum(_z(NET)).cast(SUM_TYPE).alias("net_weight_kg"),
        F.sum(_z(ROTTEN)).cast(SUM_TYPE).alias("rotten_damaged_weight_kg"),
        _mean(BRIX).alias("avg_brix"),
        F.sum(_z(VALUE)).cast(SUM_TYPE).alias("total_value_usd"),
        F.count_if(broken).alias("exception_loads"))
    good = F.col("net_weight_kg") - F.col("rotten_damaged_weight_kg")
    return totals.select("grower", "loads", "net_weight_kg", "rotten_damaged_weight_kg",
                         _pct(good, F.col("net_weight_kg")).alias("acceptable_pct"),
                         "avg_brix", "total_value_usd", "exception_loads")
