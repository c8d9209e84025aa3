"""Value typing rules on small frames built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fieldbook.functions import text as T
from fieldbook.functions import values as V
from fieldbook.functions.times import iso_to_utc
from fieldbook.operators import answers as A


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(x,) for x in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_trim_unicode(spark):
    got = _one(spark, T.utrim("v"), ["  a b\t ", "  ", None, "x"])
    assert got == ["a b", "", None, "x"]


def test_numbers(spark):
    vals = ["1,234.5", "12,340", "1,5", " 7 ", "nan", "inf", "1000000000000", "-3.25e2", "", None, "n/a", "5."]
    sniffed = _one(spark, V.num_sniffed("v"), vals)
    strict = _one(spark, V.num_strict("v"), vals)
    assert sniffed == [Decimal("1234.5"), Decimal("12340"), Decimal("15"), Decimal("7"), None, None, None,
                       Decimal("-325"), None, None, None, Decimal("5")]
    assert strict[:3] == [None, None, None]
    assert strict[3] == Decimal("7")
    assert strict[6] is None


def test_declared_number_needs_type(spark):
    df = spark.createDataFrame([("12.5", "Decimal"), ("12.5", "Text"), ("3", "Calculation")], "v string, t string")
    got = [r[0] for r in df.select(V.num_declared("v", "t")).collect()]
    assert got == [Decimal("12.5"), None, Decimal("3")]


def test_dates_per_profile(spark):
    vals = ["03/04/2026", "14/03/2026", "2026-03-14", "3/4/2026", "31/02/2026", "14-03-2026", "2026/03/14",
            "yesterday", " 2026-1-5 ", None]
    intake = _one(spark, V.parse_date("v", "intake"), vals)
    shift = _one(spark, V.parse_date("v", "shift"), vals)
    pivot = _one(spark, V.parse_date("v", "pivot"), vals)
    d = dt.date
    assert intake == [d(2026, 4, 3), d(2026, 3, 14), d(2026, 3, 14), d(2026, 4, 3), None, d(2026, 3, 14),
                      d(2026, 3, 14), None, d(2026, 1, 5), None]
    assert shift[:2] == [d(2026, 3, 4), d(2026, 3, 14)]
    assert pivot[:2] == [d(2026, 3, 4), None]


def test_times(spark):
    vals = ["12:05 AM", "1:05 PM", "13:05", "24:00", "7:3:9", "12:00 pm", "1:05  am", "13:05 PM", "", None]
    got = _one(spark, V.parse_time("v"), vals)
    assert got == ["00:05:00", "13:05:00", "13:05:00", None, "07:03:09", "12:00:00", "01:05:00", None, None, None]
    legacy = _one(spark, V.parse_time("v", twelve_hour=False), vals)
    assert legacy[:3] == [None, None, "13:05:00"]


def test_staged_typing_matches_column_rules(spark):
    vals = ["1:05 PM", "03/04/2026", "1,5", "13:05:07", "x", None]
    df = spark.createDataFrame([(i, v, "Time") for i, v in enumerate(vals)], "response_id long, value_text string, "
                                                                             "field_type string")
    t = A.type_time_values(df).orderBy("response_id").collect()
    assert [r.time_sniffed for r in t] == _one(spark, V.parse_time("v"), vals)
    n = A.type_numeric_values(df).orderBy("response_id").collect()
    assert [r.num_sniffed for r in n] == _one(spark, V.num_sniffed("v"), vals)


def test_iso_times(spark):
    vals = ["2026-03-14T06:30:00Z", "2026-03-14T08:30:00+02:00", "2026-03-14 06:30", "2026-03-14",
            "2026-03-14T06:30:00.987654", "14/03/2026", "2026", "", None, "2026-02-30T00:00:00Z"]
    got = _one(spark, iso_to_utc(F.col("v")), vals)
    t = dt.datetime(2026, 3, 14, 6, 30)
    assert got == [t, t, t, dt.datetime(2026, 3, 14), t, None, None, None, None, None]
