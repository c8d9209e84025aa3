"""The intake load's counters against a brute-force Python reading of the same run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fieldbook.plans import loads as LD
from test_flatten_bruteforce import sniffed_rows, usable
from test_pages_bruteforce import _int, _items, _pages


def _iso(s):
    """ISO text to a UTC wall-clock datetime, as the loaders read it; None when unreadable."""
    if not isinstance(s, str):
        return None
    t = s.strip()
    try:
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if len(t) < 10 or t[4] != "-" or "/" in t:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v.replace(microsecond=0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_counters(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    reg = spark.read.parquet(f"{folder}/form_registry.parquet").collect()
    forms = {r.form_id for r in reg if r.etl_process_name == "intake_etl.py" and r.is_active}
    pages = _pages(spark, folder)
    run = min(p[0] for p in pages)
    ctl = {r.process_name: r for r in spark.read.parquet(f"{folder}/etl_control.parquet").collect()}
    old = ctl["intake_etl.py"].last_created_after_utc if "intake_etl.py" in ctl else None
    bound = old - dt.timedelta(hours=6) if old else dt.datetime(2025, 1, 1)
    items = []
    for r_run, form, page, status, body, _ in pages:
        if r_run != run or status != 200 or form not in forms:
            continue
        for it in _items(body, "intake") or []:
            if isinstance(it, dict) and _int(it.get("form_id")) == form:
                t = _iso(it.get("created_at"))
                if t is not None and t >= bound:
                    items.append((_int(it.get("id")), t))
    ids = {i for i, _ in items if i is not None}
    staged = {r.submission_id for r in spark.read.parquet(f"{folder}/stg_submission.parquet").collect()}
    docs = {k: v for k, v in usable(spark, folder).items() if k[0] == run and k[1] in ids}
    flat = sniffed_rows(docs)
    resp_ids = {r[1] for r in flat if r[1] is not None}
    staged_resp = {r.response_id for r in spark.read.parquet(f"{folder}/stg_response.parquet").collect()}
    marks = [t for _, t in items] + ([old] if old else [])
    out = os.path.join(tempfile.mkdtemp(prefix="fieldbook-load-"), "out")
    got = LD.intake_incremental_load(spark, folder, out_dir=out).first()
    assert (got.submissions_fetched, got.submissions_after_filter) == (len(items), len(ids))
    assert (got.submissions_inserted, got.submissions_updated) == (len(ids - staged), len(ids & staged))
    assert got.responses_fetched == len(flat)
    assert (got.responses_inserted, got.responses_updated) == (len(resp_ids - staged_resp),
                                                               len(resp_ids & staged_resp))
    assert got.new_watermark == (max(marks) if marks else None)
