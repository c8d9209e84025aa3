"""Drum rows against a brute-force Python fold over the staged answers (last answer wins)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fieldbook.plans import staging as S
from test_flatten_bruteforce import date, number, time

FORM = 4902155
HEADER = {"Series Number": "series_number", "Seies Number": "series_number", "Start Date": "start_date",
          "Shift Time": "shift_time", "Shift Start Time": "shift_start_time", "Shift Supervisor": "shift_supervisor",
          "Quality Assistant": "quality_assistant", "Drum Fillers": "drum_fillers"}
GROUP = {"Drum Number": "drum_number", "Barcode": "barcode", "Drum Type": "drum_type",
         "Foil Bag Batch Number": "foil_bag_batch_number", "Product Batch Number": "product_batch_number",
         "Filling Time": "filling_time", "Lid Seal Good/Bad": "lid_seal_status", "Packaging weight": "packaging_weight",
         "Content Weight": "content_weight", "Gross Weight": "gross_weight", "Comment": "comment_text"}
NUMS = {"drum_number", "packaging_weight", "content_weight", "gross_weight"}


def _norm(s):
    s = s.strip() if s is not None else None
    return s or None


def _header_value(col, r):
    v = _norm(r.value_text)
    if col == "start_date":
        return date(v, ("mdy/",))
    if col == "shift_start_time":
        return time(v)
    return v


def _group_value(col, r):
    if col in NUMS:
        return r.value_numeric if r.value_numeric is not None else number(r.value_text, False)
    if col == "foil_bag_batch_number":
        return f"{r.value_numeric:.6f}" if r.value_numeric is not None else _norm(r.value_text)
    if col == "filling_time":
        return time(_norm(r.value_text))
    return _norm(r.value_text)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drum_rows(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    subs = {r.submission_id: r for r in spark.read.parquet(f"{folder}/stg_submission.parquet").collect()}
    answers = sorted((r for r in spark.read.parquet(f"{folder}/stg_response.parquet").collect()
                      if r.form_id == FORM and r.submission_id in subs), key=lambda r: r.response_id)
    heads, groups = {}, {}
    for r in answers:
        label = r.label.strip() if r.label is not None else None
        key = _norm(r.multi_key)
        if key is None:
            if label in HEADER and subs[r.submission_id].form_id == FORM:
                heads.setdefault(r.submission_id, {})[HEADER[label]] = _header_value(HEADER[label], r)
        else:
            g = groups.setdefault((r.submission_id, key), {})
            if label in GROUP:
                g[GROUP[label]] = _group_value(GROUP[label], r)
    got = {(r.submission_id, r.multi_key): r.asDict() for r in S.build_drum_rows(spark, folder).collect()}
    assert set(got) == set(groups)
    bad = []
    for (sid, key), g in groups.items():
        row = got[(sid, key)]
        want = {c: None for c in list(HEADER.values()) + list(GROUP.values())}
        want.update(heads.get(sid, {}))
        want.update(g)
        for c, v in want.items():
            w = Decimal(v) if isinstance(v, Decimal) else v
            if row[c] != w:
                bad.append((sid, key, c, row[c], w))
        if row["form_id"] != subs[sid].form_id or row["status"] != subs[sid].status:
            bad.append((sid, key, "meta"))
    assert not bad[:3]
