"""Answer typing of the whole staged answer table against brute-force Python rules."""

from __future__ import annotations

import pytest

from fieldbook.plans import staging as S
from test_flatten_bruteforce import DECLARED, INTAKE, date, number, time

SHIFT = ("ymd-", "mdy/", "dmy/", "dmy-", "ymd/")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typing(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = spark.read.parquet(f"{folder}/stg_response.parquet").select(
        "response_id", "value_text", "field_type").collect()
    src = {r.response_id: (r.value_text, r.field_type) for r in rows}
    nums = {r.response_id: (r.num_sniffed, r.num_declared, r.num_pivot)
            for r in S.type_numeric_values(spark, folder).collect()}
    dates = {r.response_id: (r.date_intake, r.date_shift, r.date_declared, r.date_pivot)
             for r in S.type_date_values(spark, folder).collect()}
    times = {r.response_id: (r.time_sniffed, r.time_declared, r.time_legacy)
             for r in S.type_time_values(spark, folder).collect()}
    bad = []
    for rid, (v, ft) in src.items():
        want_n = (number(v, True), number(v, False) if ft in ("Decimal", "Calculation") else None, number(v, False))
        want_d = (date(v, INTAKE), date(v, SHIFT), date(v, DECLARED) if ft == "Date" else None, date(v, ("mdy/",)))
        want_t = (time(v), time(v) if ft == "Time" else None, time(v, twelve=False))
        if (nums[rid], dates[rid], times[rid]) != (want_n, want_d, want_t):
            bad.append((rid, v, ft, nums[rid], want_n, dates[rid], want_d, times[rid], want_t))
    assert not bad[:3]
