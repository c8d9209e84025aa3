"""Event-time text from the API to UTC timestamps (``timestamp_ntz`` holding UTC wall clock)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbook.functions.text import col_of, utrim

# ISO 8601 extended form: date, optional T/space + hh:mm[:ss[.fff]], optional Z or +-hh:mm.
_ISO = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
        r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$")


def iso_to_utc(c) -> Column:
    """Parse ISO text; with a zone convert to UTC, without one take it as UTC.

    Fractions of a second are cut. Day-first dates, bare years and empty text give null.
    The result does not depend on the session time zone.
    """
    t = utrim(col_of(c))
    ok = t.rlike(_ISO)
    day = F.try_to_date(F.regexp_extract(t, _ISO, 1), "yyyy-MM-dd")
    hh = F.coalesce(F.regexp_extract(t, _ISO, 2).try_cast("int"), F.lit(0))
    mi = F.coalesce(F.regexp_extract(t, _ISO, 3).try_cast("int"), F.lit(0))
    ss = F.coalesce(F.regexp_extract(t, _ISO, 4).try_cast("int"), F.lit(0))
    zone = F.regexp_extract(t, _ISO, 5)
    sign = F.when(zone.startswith("-"), -1).otherwise(1)
    zh = F.coalesce(F.substring(zone, 2, 2).try_cast("int"), F.lit(0))
    zm = F.coalesce(F.substring(zone, 5, 2).try_cast("int"), F.lit(0))
    valid = ok & day.isNotNull() & hh.between(0, 23) & mi.between(0, 59) & ss.between(0, 59) \
        & zh.between(0, 23) & zm.between(0, 59)
    local = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hh, mi, ss)
    offset_min = sign * (zh * 60 + zm)
    return F.when(valid, local - F.make_dt_interval(F.lit(0), F.lit(0), offset_min, F.lit(0)))


def utc_text(c) -> Column:
    """A UTC timestamp as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.date_format(col_of(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_literal(text: str) -> Column:
    """An ISO instant literal as ``timestamp_ntz`` in UTC."""
    return iso_to_utc(F.lit(text))
