"""Sniffed and declared flattening against a brute-force Python reading of the documents."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from fieldbook.plans import ingest as G

NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")
T24 = re.compile(r"([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?")
T12 = re.compile(r"([0-9]{1,2}):([0-9]{1,2}) +([AaPp][Mm])")
SHAPES = {
    "ymd-": (re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"), (0, 1, 2)),
    "dmy/": (re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"), (2, 1, 0)),
    "mdy/": (re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"), (2, 0, 1)),
    "dmy-": (re.compile(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"), (2, 1, 0)),
    "ymd/": (re.compile(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})"), (0, 1, 2)),
}
INTAKE = ("ymd-", "dmy/", "dmy-", "ymd/")
DECLARED = ("mdy/", "ymd-")


def strip(s):
    return s.strip() if s is not None else None


def number(s, commas):
    if s is None:
        return None
    s = s.replace(",", "") if commas else s
    s = s.strip()
    if not NUM.fullmatch(s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 12:
        return None
    return d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def date(s, order):
    s = strip(s)
    if not s:
        return None
    for k in order:
        rx, (yi, mi, di) = SHAPES[k]
        m = rx.fullmatch(s)
        if m:
            g = [int(x) for x in m.groups()]
            try:
                return dt.date(g[yi], g[mi], g[di])
            except ValueError:
                continue
    return None


def time(s, twelve=True):
    s = strip(s)
    if not s:
        return None
    m = T24.fullmatch(s)
    if m:
        h, mi, se = int(m[1]), int(m[2]), int(m[3] or 0)
        if h <= 23 and mi <= 59 and se <= 59:
            return f"{h:02d}:{mi:02d}:{se:02d}"
    m = T12.fullmatch(s)
    if twelve and m:
        h, mi = int(m[1]), int(m[2])
        if 1 <= h <= 12 and mi <= 59:
            h = h % 12 + (12 if m[3].upper() == "PM" else 0)
            return f"{h:02d}:{mi:02d}:00"
    return None


class Num(float):
    """A JSON fraction that remembers how it was written."""

    def __new__(cls, written):
        obj = super().__new__(cls, written)
        obj.written = written
        return obj


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def int_or_digits(x):
    if is_int(x):
        return x
    if isinstance(x, str) and re.fullmatch(r"[0-9]+", x):
        return int(x)
    return None


def present(x):
    return not (x is None or x is False or x == 0 or x == "") or isinstance(x, (list, dict))


def text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (list, dict)):
        return json.dumps(x, separators=(",", ":"), ensure_ascii=False)
    return x.written if isinstance(x, Num) else str(x)


def text_or_json(x):
    return x if isinstance(x, str) else (None if x is None else json.dumps(x, separators=(",", ":")))


def usable(spark, folder):
    rows = spark.read.parquet(f"{folder}/submission_docs.parquet").where("status_code = 200").collect()
    best = {}
    for r in rows:
        p = r.payload
        if p is None or not p.lstrip(" \t\r\n").startswith("{"):
            continue
        try:
            doc = json.loads(p, parse_float=Num)
        except ValueError:
            continue
        k = (r.run_id, r.submission_id)
        if k not in best or (r.fetched_at_utc, p) > (best[k][0], best[k][1]):
            best[k] = (r.fetched_at_utc, p, doc)
    return {k: v[2] for k, v in best.items()}


def sniffed_rows(docs):
    out = []
    for (run, _), d in docs.items():
        if not (present(d.get("id")) and present(d.get("form_id"))):
            continue
        resps = d.get("responses")
        if not isinstance(resps, list):
            continue
        for e in resps:
            if isinstance(e, str) and e.lstrip(" \t\r\n").startswith("{"):
                try:
                    e = json.loads(e)
                except ValueError:
                    continue
            if not isinstance(e, dict) or not present(e.get("id")):
                continue
            raw = e["value_text"] if e.get("value_text") is not None else e.get("value")
            nested = isinstance(raw, (list, dict))
            vt = text(raw)

            def slot(name, parse):
                s = e.get(name)
                if s is None:
                    return parse(vt)
                return None if isinstance(s, (list, dict)) else parse(text(s))
            ft = e.get("field_type") if present(e.get("field_type")) else e.get("type")
            disp = e.get("displayed")
            mk = next((e[k] for k in ("multi_key", "key", "field_key") if e.get(k) is not None), None)
            out.append((
                run, int_or_digits(e.get("id")), int_or_digits(d.get("id")), int_or_digits(d.get("form_id")), int_or_digits(e.get("entry_id")),
                text_or_json(ft), text_or_json(e.get("label")), text_or_json(e.get("export_label")),
                None if disp is None or isinstance(disp, (list, dict)) else bool(disp),
                vt, json.loads(vt) if nested else None,
                slot("value_numeric", lambda s: number(s, True)), slot("value_date", lambda s: date(s, INTAKE)),
                slot("value_time", time), text(mk)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sniffed(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = sorted(sniffed_rows(usable(spark, folder)), key=repr)
    got = sorted(((r.run_id, r.response_id, r.submission_id, r.form_id, r.entry_id, r.field_type, r.label,
                   r.export_label, r.displayed, r.value_text, json.loads(r.value_json) if r.value_json else None,
                   r.value_numeric, r.value_date, r.value_time, r.multi_key)
                  for r in G.flatten_responses_sniffed(spark, folder).collect()), key=repr)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad[:3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_declared(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = {}
    for (run, _), d in usable(spark, folder).items():
        resps = d.get("responses")
        if not isinstance(resps, list) or any(not isinstance(e, dict) for e in resps):
            continue
        for i, e in enumerate(resps):
            ty = e.get("type")
            vt = text(e.get("value"))
            want[(run, int_or_digits(d.get("id")), i + 1)] = (
                int_or_digits(e.get("id")), text_or_json(ty), bool(e.get("displayed")) if present(e.get("displayed"))
                else False, vt,
                number(vt, False) if ty in ("Decimal", "Calculation") else None,
                date(vt, DECLARED) if ty == "Date" else None, time(vt) if ty == "Time" else None,
                text(e.get("multi_key")), e)
    got = {}
    for r in G.flatten_responses_declared(spark, folder).collect():
        got[(r.run_id, r.submission_id, r.response_ordinal)] = (
            r.response_id, r.field_type, r.displayed, r.value_text, r.value_numeric, r.value_date, r.value_time,
            r.multi_key, json.loads(r.value_json))
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad[:3]
