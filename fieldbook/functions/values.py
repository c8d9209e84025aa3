"""Typing of answer text as numbers, dates and times of day.

Each loader of the plant's forms accepts a different set of shapes; the rules are column
expressions so a whole response table is typed inside whole-stage codegen. A value that does
not read becomes null and its text is kept by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.text import blank_to_null, col_of, utrim

DEC = "decimal(18,6)"

# Decimal grammar shared by all numeric rules: sign, ASCII digits, optional point and
# fraction, optional exponent. nan/inf and anything else do not match.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

# Values at or above this magnitude are rejected (13-digit barcodes do not fit the column).
MAX_MAGNITUDE = 10 ** 12


def _to_decimal(text: Column) -> Column:
    # A value just below the bound can round up to it; the column can't hold that, so it is null as well.
    wide = F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,12)"))
    return F.when(F.abs(wide) < F.lit(MAX_MAGNITUDE), wide.try_cast(DEC))


def num_sniffed(c) -> Column:
    """Remove every comma, trim, then read a decimal (``12,340`` is 12340, ``1,5`` is 15)."""
    return _to_decimal(utrim(F.regexp_replace(col_of(c), ",", "")))


def num_strict(c) -> Column:
    """Trim, then read a decimal; a comma makes the value invalid."""
    return _to_decimal(utrim(col_of(c)))


def num_declared(c, field_type) -> Column:
    """Only fields declared ``Decimal`` or ``Calculation`` are read, strictly."""
    return F.when(col_of(field_type).isin("Decimal", "Calculation"), num_strict(c))


# Date shapes: name -> (shape regex, Spark pattern). Day and month 1 or 2 digits, year 4.
DATE_SHAPES = {
    "ymd-": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "y-M-d"),
    "dmy/": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/y"),
    "mdy/": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/y"),
    "dmy-": (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-y"),
    "ymd/": (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "y/M/d"),
}

# Format orders per loader profile; the first format that reads a real date wins.
DATE_ORDERS = {
    "intake": ("ymd-", "dmy/", "dmy-", "ymd/"),
    "shift": ("ymd-", "mdy/", "dmy/", "dmy-", "ymd/"),
    "declared": ("mdy/", "ymd-"),
    "pivot": ("mdy/",),
}


def parse_date(c, order) -> Column:
    """Read trimmed text by the given shape names, first real calendar date wins."""
    if isinstance(order, str):
        order = DATE_ORDERS[order]
    t = blank_to_null(c)
    tries = [F.when(t.rlike(DATE_SHAPES[k][0]), F.try_to_date(t, DATE_SHAPES[k][1])) for k in order]
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def date_declared(c, field_type) -> Column:
    return F.when(col_of(field_type) == "Date", parse_date(c, "declared"))


_T24 = r"^[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$"
_T12 = r"^[0-9]{1,2}:[0-9]{1,2} +[AaPp][Mm]$"


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def time_from_trimmed(t: Column, twelve_hour: bool = True) -> Column:
    """``HH:mm:ss`` from already trimmed text (see :func:`parse_time`)."""
    parts = F.when(t.rlike(_T24) | t.rlike(_T12), F.split(t, "[: ]+"))
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    third = F.try_element_at(parts, F.lit(3))
    s24 = F.coalesce(third.try_cast("int"), F.lit(0))
    ok24 = t.rlike(_T24) & h.between(0, 23) & m.between(0, 59) & s24.between(0, 59)
    out = F.when(ok24, F.concat_ws(":", _two(h), _two(m), _two(s24)))
    if twelve_hour:
        pm = F.upper(third) == "PM"
        ok12 = t.rlike(_T12) & h.between(1, 12) & m.between(0, 59)
        hour = (h % 12) + F.when(pm, 12).otherwise(0)
        out = out.when(ok12, F.concat_ws(":", _two(hour), _two(m), F.lit("00")))
    return out


def parse_time(c, twelve_hour: bool = True) -> Column:
    """``H:M`` or ``H:M:S`` (24-hour) and optionally ``H:M AM/PM``, as ``HH:mm:ss``.

    Hours 0-23 (1-12 with AM/PM, 12 AM is 00), minutes and seconds 0-59, one or two digits
    each; ``24:00`` and anything else give null.
    """
    return time_from_trimmed(blank_to_null(c), twelve_hour)


def time_declared(c, field_type) -> Column:
    return F.when(col_of(field_type) == "Time", parse_time(c))


def add_typed(df: DataFrame, src: str, outputs: dict, gate: dict | None = None, prefix: str = "_ty") -> DataFrame:
    """Type one text column into several outputs, computing shared steps once.

    ``outputs`` maps an output column to a rule: ``num_sniffed``, ``num_strict``,
    ``date:<order>`` (an order of :data:`DATE_ORDERS`), ``time`` (24- and 12-hour) or
    ``time24``. ``gate`` optionally maps an output to a boolean column; the output is null
    where the gate is false. Trimmed text, comma-free text and time parts are materialised
    as columns first, so each output reads them instead of re-deriving them.
    """
    gate = gate or {}
    t, tc, p, h, m, third = (f"{prefix}_{x}" for x in ("t", "tc", "p", "h", "m", "x"))
    rules = set(outputs.values())
    # Text between two visible ASCII characters has nothing to trim; the search for white space is costly.
    text = F.col(src)
    clean = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    df = df.withColumn(t, F.when(clean, text).otherwise(blank_to_null(text)))
    if "num_sniffed" in rules:
        df = df.withColumn(tc, F.when(clean & ~text.contains(","), text).otherwise(utrim(F.regexp_replace(text, ",", ""))))
    timed = any(r.startswith("time") for r in rules)
    if timed:
        # Only text shaped like a time is split and cast (casts of other text are costly).
        shaped = F.col(t).rlike(_T24) | F.col(t).rlike(_T12)
        df = df.withColumn(p, F.when(shaped, F.split(F.col(t), "[: ]+")))
        df = df.select("*", F.try_element_at(F.col(p), F.lit(1)).try_cast("int").alias(h),
                       F.try_element_at(F.col(p), F.lit(2)).try_cast("int").alias(m),
                       F.try_element_at(F.col(p), F.lit(3)).alias(third))
    tcol = F.col(t)
    cols = []
    for out, rule in outputs.items():
        if rule == "num_sniffed":
            c = _to_decimal(F.col(tc))
        elif rule == "num_strict":
            c = _to_decimal(tcol)
        elif rule.startswith("date:"):
            order = DATE_ORDERS[rule.split(":", 1)[1]]
            tries = [F.when(tcol.rlike(DATE_SHAPES[k][0]), F.try_to_date(tcol, DATE_SHAPES[k][1])) for k in order]
            c = F.coalesce(*tries) if len(tries) > 1 else tries[0]
        elif rule in ("time", "time24"):
            c = _time_from_parts(tcol, F.col(h), F.col(m), F.col(third), rule == "time")
        else:
            raise ValueError(f"unknown typing rule {rule!r}")
        if out in gate:
            c = F.when(gate[out], c)
        cols.append(c.alias(out))
    keep = [x for x in df.columns if not x.startswith(prefix + "_") and x not in outputs]
    return df.select(*keep, *cols)


def _time_from_parts(t: Column, h: Column, m: Column, third: Column, twelve_hour: bool) -> Column:
    s24 = F.coalesce(third.try_cast("int"), F.lit(0))
    ok24 = t.rlike(_T24) & h.between(0, 23) & m.between(0, 59) & s24.between(0, 59)
    out = F.when(ok24, F.concat_ws(":", _two(h), _two(m), _two(s24)))
    if twelve_hour:
        pm = F.upper(third) == "PM"
        ok12 = t.rlike(_T12) & h.between(1, 12) & m.between(0, 59)
        hour = (h % 12) + F.when(pm, 12).otherwise(0)
        out = out.when(ok12, F.concat_ws(":", _two(hour), _two(m), F.lit("00")))
    return out
